"""Physical plan tests for large archives: scan counts, column pruning, predicate pushdown and no forced broadcasts."""

import re
from collections import Counter

import pytest

from chatlens import Archive, History
from chatlens.jobs import updates
from chatlens.operators import conversations, feeds, media, merge
from chatlens.plans import catalog
from chatlens.plans.data_folder import Sandbox, read_accepted, read_history
from chatlens.schemas import CHANNEL_POSTS, COPY_RECEIPTS, GROUP_HISTORY, MESSAGES
from chatlens.sources.chat_csv import FILE_ORDER
from tests.builders import NOON, make_df, group_records, payload, post

PLANS = catalog()


@pytest.fixture(scope="module")
def large(spark):
    """Return a session with automatic broadcast joins disabled, to simulate large tables."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.maxMetadataStringLength", "1000")
    return session


@pytest.fixture(scope="module")
def data_dir(data_root) -> str:
    return str(data_root / "sf0.001")


@pytest.fixture
def explain(capsys):
    def get_physical_plan(df, execute: bool = False) -> str:
        if execute:
            df.collect()
        df.explain()
        return capsys.readouterr().out.split("== Initial Plan ==")[0]

    return get_physical_plan


def message_scans(plan: str) -> list[str]:
    return [
        line
        for line in plan.splitlines()
        if "FileScan" in line and "messages.parquet" in line
    ]


@pytest.mark.parametrize(
    "name",
    ["chat_share", "user_month_ranked", "avg_text_length", "responder_pair_counts"],
)
def test_rank_join_does_not_rescan_messages(large, data_dir, explain, name):
    assert (
        len(message_scans(explain(PLANS[name].run(large, data_dir), execute=True))) == 1
    )


@pytest.mark.parametrize(
    "name", ["starter_responder", "opening_pairs", "user_count_view"]
)
def test_window_group_limit_is_applied_before_shuffle(large, data_dir, explain, name):
    assert re.search(
        "WindowGroupLimit .* Partial", explain(PLANS[name].run(large, data_dir))
    )


def test_low_volume_days_are_shuffled_once_by_chat_title(large, data_dir, explain):
    assert (
        explain(PLANS["starter_responder"].run(large, data_dir)).count(
            "Exchange hashpartitioning(chat_title"
        )
        == 1
    )


def test_skewed_day_is_reduced_before_repartitioning(large):
    """Chat 0 has 2,000 authors on one day. Ten other chats have ten each."""
    ids_df = large.range(2_100)
    messages_df = ids_df.selectExpr(
        "id",
        "timestamp_seconds(30000 + id) AS send_date",
        "IF(id < 2000, 0, id % 10 + 1) AS chat_id",
        "id AS sender_user_id",
    )
    users_df = ids_df.selectExpr(
        "id", "string(id) AS first_name", "'' AS last_name", "'' AS username"
    )
    history = History.of(
        messages_df, large.range(11).selectExpr("id", "string(id) AS title"), users_df
    )
    assert (
        collect_row_metrics(conversations.daily_openings(history, crowded_above=500))[
            "repartitioned"
        ]
        == 100
    )


def test_chat_filter_is_pushed_down_to_scan(large, data_dir, explain):
    history = read_history(large, data_dir)
    title = history.chats.dropna().first().chat_title
    (scan,) = message_scans(explain(history.titled(title).chat_tally()))
    assert re.search(r"PushedFilters: .*(In|EqualTo)\(chat_id", scan)


def test_payload_is_parsed_once(large, data_dir, explain):
    assert (
        explain(PLANS["distinct_senders"].run(large, data_dir)).count("from_json") == 1
    )


def test_small_batch_merge_avoids_archive_shuffle_and_prunes_message_text(
    spark, data_root, explain
):
    sandbox = Sandbox(spark, str(data_root / "sf0.01"))
    posts_df = sandbox.scratch.materialize(
        read_accepted(spark, sandbox.data_dir, CHANNEL_POSTS)
    )
    plan = explain(
        merge.merge_posts(
            merge.get_stored_state(sandbox.archive.read(MESSAGES), posts_df), posts_df
        )
    ).splitlines()
    (scan_index,) = [
        i for i, line in enumerate(plan) if "FileScan" in line and "uploaded" in line
    ]
    assert "message_text" not in plan[scan_index]
    assert re.search("BroadcastHashJoin.*LeftSemi", plan[scan_index - 2])


def test_revisions_are_joined_only_when_revised_columns_are_read(
    spark, data_dir, explain
):
    archive = Sandbox(spark, data_dir).archive
    archive.commit(
        revise={MESSAGES: archive.read(MESSAGES).where("uploaded IS NOT NULL")}
    )
    assert "Join" not in explain(archive.read(MESSAGES).groupBy("chat_id").max("id"))
    assert "Join" in explain(archive.read(MESSAGES).select("uploaded"))


@pytest.mark.parametrize(
    "name", ["starter_responder", "opening_pairs", "approx_text_length_quartiles"]
)
def test_messages_are_reduced_before_dimension_joins(large, data_dir, explain, name):
    plan = explain(PLANS[name].run(large, data_dir))
    nodes_above_scan = re.findall(
        "Join|Exchange|WindowGroupLimit|HashAggregate",
        plan[: plan.index("messages.parquet")],
    )
    assert nodes_above_scan.count("Join") == 2 and nodes_above_scan[-1] in (
        "WindowGroupLimit",
        "HashAggregate",
    )


@pytest.fixture(scope="module")
def revised(large, tmp_path_factory) -> Archive:
    """Build a time-ordered, multi-file archive of 200,000 messages in 100 chats. A revision adds links to half."""
    archive = Archive(large, tmp_path_factory.mktemp("revised"))
    messages_df = large.range(200_000).selectExpr(
        "id",
        "timestamp_seconds(id) AS send_date",
        "id % 100 AS chat_id",
        "1 AS sender_user_id",
        "'' AS message_text",
        "IF(id % 1000 < 2, 'photo', 'web') AS content_type",
        "'a' AS metadata",
        "IF(id % 1000 = 3, 'old', NULL) AS uploaded",
    )
    large.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    archive.commit(append={MESSAGES: messages_df})
    archive.commit(
        revise={
            MESSAGES: messages_df.where("id % 2 = 0").selectExpr(
                "* EXCEPT (uploaded)", "'new' AS uploaded"
            )
        }
    )
    large.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    return archive


def collect_row_metrics(df) -> Counter:
    """Execute ``df`` and return its ``scanned``, ``shuffled`` and ``repartitioned`` (a subset of shuffled) row counts."""
    df.collect()
    totals = Counter()
    nodes = [df._jdf.queryExecution().executedPlan().executedPlan()]
    for node in nodes:
        if node.nodeName().endswith("QueryStage"):
            nodes.append(node.plan())
        elif node.nodeName() == "Exchange":
            totals["shuffled"] += (
                records_written := node.metrics().apply("shuffleRecordsWritten").value()
            )
            if node.shuffleOrigin().toString() == "REPARTITION_BY_COL":
                totals["repartitioned"] += records_written
        elif node.nodeName().startswith("Scan parquet"):
            totals["scanned"] += node.metrics().apply("numOutputRows").value()
        nodes += [node.children().apply(i) for i in range(node.children().size())]
    return totals


@pytest.mark.parametrize(
    ("job", "table", "rows"),
    [
        (updates.merge_channel_posts, CHANNEL_POSTS, [post(1, 4242, chat=42)]),
        (
            updates.append_group_messages,
            GROUP_HISTORY,
            group_records(payload(4242, chat=42)),
        ),
        (updates.apply_receipts, COPY_RECEIPTS, [(1, NOON, 42, 4242, "new")]),
    ],
)
def test_single_row_batch_prunes_revised_archive_scan_and_shuffles_only_its_key(
    revised, monkeypatch, job, table, rows
):
    lookups, original_lookup = [], revised.lookup
    monkeypatch.setattr(
        revised,
        "lookup",
        lambda *args: lookups.append(original_lookup(*args)) or lookups[-1],
    )
    batch_df = make_df(revised.spark, table, rows)
    job(revised, batch_df if table is COPY_RECEIPTS else feeds.check(batch_df, table))
    metrics = collect_row_metrics(*lookups)
    assert 0 < metrics["shuffled"] <= 2 and 0 < metrics["scanned"] < 40_000


@pytest.mark.parametrize(
    ("condition", "matching"),
    [(media.IS_PENDING_UPLOAD, 400), ("contains(uploaded, 'old')", 200)],
)
def test_upload_and_migration_plans_shuffle_only_matching_stored_rows(
    revised, condition, matching
):
    revision_shuffle_rows = 2 * 100_000
    assert (
        0
        < collect_row_metrics(revised.state_where(MESSAGES, condition))["shuffled"]
        <= matching + revision_shuffle_rows
    )


def test_archived_files_resolves_links_only_for_staged_files(large):
    ids_df = large.range(10_000)
    messages_df = ids_df.selectExpr(
        "id % 7 AS chat_id", "string(id) AS metadata", "'link/1/' || id AS uploaded"
    )
    staged_df = ids_df.where("id < 10").selectExpr(
        "string(id % 7) AS folder", "string(id) AS name", "1 AS size"
    )
    released_df = media.archived_files(
        staged_df, messages_df, ids_df.selectExpr("'1/' || id AS object_key"), "link/"
    )
    message_and_object_rows = 2 * 10_000
    assert collect_row_metrics(released_df)["shuffled"] < message_and_object_rows + 100
    assert released_df.count() == 10


def test_revised_archive_export_shuffles_message_text_only_for_sort(revised, explain):
    sorted_df = revised.read_sorted(MESSAGES, FILE_ORDER)
    plan = explain(sorted_df)
    plan_above_text_scan = plan[: re.search("FileScan[^\n]*message_text", plan).start()]
    assert re.findall(r"Exchange \w+", plan_above_text_scan) == [
        "Exchange rangepartitioning"
    ]
    assert sorted_df.toArrow() == revised.read(MESSAGES).orderBy(*FILE_ORDER).toArrow()
