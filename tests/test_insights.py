"""Tests for graph algorithms, approximations and models, using brute-force references or accuracy thresholds.

All names and messages defined here are synthetic.
"""

import itertools
import json
import random
from collections import Counter, defaultdict
from datetime import timedelta

import numpy as np
import pytest
from pyspark.sql import Observation
from pyspark.sql import functions as F
from pyspark.ml.classification import LogisticRegressionModel

from chatlens.models.forecast import backtest_weekly_volume
from chatlens.models.unanswered import conversation_features, predict_unanswered
from chatlens.operators import coverage, network
from chatlens.plans import insights
from chatlens.plans.shared_sql import LABELLED, STORED
from chatlens.schemas import CHATS, MESSAGES, Table
from tests.builders import NOON, make_df, make_history, message, text_message
from tests.comparison import assert_rows, query_duckdb, collect_sorted_rows

EDGES = Table("edges", {"high": "bigint", "low": "bigint"})

VOICES_SQL = f"""
WITH {STORED}
SELECT chat_id, send_date::DATE AS day, list(sender_user_id ORDER BY send_date, id) AS voices
FROM stored WHERE hour(send_date) >= 7 AND sender_user_id IN (SELECT id FROM users) GROUP BY ALL"""


@pytest.fixture(params=["sample", "awkward"])
def data_dir(request, data_root, awkward_dir) -> str:
    return str(data_root / "sf0.1" if request.param == "sample" else awkward_dir)


def test_connected_components_of_long_chain_and_random_edges(spark):
    rng = random.Random(1)
    chain = rng.sample(range(100), 100)
    edges = list(itertools.pairwise(chain)) + [
        (rng.randrange(100, 300), rng.randrange(100, 300)) for _ in range(120)
    ]
    component_by_node = {node: {node} for edge in edges for node in edge}
    for a, b in edges:
        merged = component_by_node[a] | component_by_node[b]
        component_by_node.update(dict.fromkeys(merged, merged))
    labels = network.connected_components(
        make_df(spark, EDGES, [(max(edge), min(edge)) for edge in edges])
    )
    assert_rows(
        labels,
        [
            (node, min(nodes))
            for node, nodes in component_by_node.items()
            if node != min(nodes)
        ],
    )


def test_overlap_is_exact_when_author_spans_many_tiles(spark):
    chats_by_user = {1: range(30), 2: range(0, 30, 2), 3: [4, 5], 4: [4, 5]}
    messages = [
        message(user, chat, user)
        for user, chats in chats_by_user.items()
        for chat in chats
    ]
    history = make_history(
        spark,
        messages,
        [(chat,) for chat in range(30)],
        [(user,) for user in chats_by_user],
    )
    shared_author_counts = Counter(
        pair
        for chats in chats_by_user.values()
        for pair in itertools.combinations(chats, 2)
    )
    overlap = network.chat_author_overlap(history, tile_chats=4).select(
        "chat_a", "chat_b", "shared_authors"
    )
    assert_rows(
        overlap, [(*pair, count) for pair, count in shared_author_counts.items()]
    )


def test_gaps_are_found_inside_and_across_id_blocks(spark):
    ids = [
        -(2**50),
        -4,
        -1,
        0,
        3,
        4,
        6,
        2**16 - 1,
        2**16,
        2**17 + 1,
        2**32 - 2,
        2**32,
        2**48 + 5,
        2**63 - 1,
    ]
    posts = make_df(
        spark, MESSAGES, [message(post_id) for post_id in ids] + [message(5, sender=2)]
    )
    gaps = coverage.channel_history_gaps(posts).select(
        "first_missing", "last_missing", "missing_count"
    )
    assert_rows(
        gaps,
        [(a + 1, b - 1, b - a - 1) for a, b in itertools.pairwise(ids) if b - a > 1],
    )


def test_influence_matches_reference_pagerank(spark, data_dir):
    edges_by_chat = defaultdict(list)
    for chat, _, senders in collect_sorted_rows(query_duckdb(data_dir, VOICES_SQL)):
        edges_by_chat[chat] += [
            (sender, senders[0]) for sender in senders if sender != senders[0]
        ][:1]
    expected = []
    for chat, edges in edges_by_chat.items():
        if users := sorted({user for edge in edges for user in edge}):
            weights = np.zeros((len(users), len(users)))
            for responder, starter in edges:
                weights[users.index(responder), users.index(starter)] += 1
            weights[weights.sum(axis=1) == 0] = 1
            scores = np.full(len(users), 1 / len(users))
            for _ in range(20):
                scores = 0.15 / len(users) + 0.85 * scores @ (
                    weights / weights.sum(axis=1, keepdims=True)
                )
            expected += [
                (chat, user, float(score)) for user, score in zip(users, scores)
            ]
    assert_rows(insights.starter_influence(spark, data_dir), expected)


def test_approx_author_counts_are_within_tolerance_at_every_cube_level(spark, data_dir):
    exact_sql = f"""WITH {STORED}
        SELECT chat_id, date_trunc('month', send_date)::DATE AS month, count(*), count(DISTINCT sender_user_id)
        FROM stored GROUP BY CUBE (chat_id, month)"""
    exact_rows = collect_sorted_rows(query_duckdb(data_dir, exact_sql))
    approx_rows = collect_sorted_rows(insights.approx_monthly_authors(spark, data_dir))
    assert [row[:3] for row in approx_rows] == [row[:3] for row in exact_rows]
    errors = [
        (abs(approx[3] - exact[3]), exact[3])
        for approx, exact in zip(approx_rows, exact_rows)
    ]
    assert all(error <= max(2, 0.1 * exact_count) for error, exact_count in errors)
    assert (
        np.mean([error <= max(1, 0.05 * exact_count) for error, exact_count in errors])
        >= 0.95
    )


def test_approx_quartiles_are_within_one_percent_rank_error(spark, data_dir):
    exact_sql = f"""WITH {LABELLED}
        SELECT chat_title, list(text_length) FROM authored WHERE text_length >= 0 GROUP BY ALL"""
    lengths = {
        title: np.array(values)
        for title, values in collect_sorted_rows(query_duckdb(data_dir, exact_sql))
    }
    estimates = collect_sorted_rows(
        insights.approx_text_length_quartiles(spark, data_dir)
    )
    assert [row[:2] for row in estimates] == [
        (title, len(values)) for title, values in lengths.items()
    ]
    for title, count, *quartiles in estimates:
        assert quartiles == sorted(quartiles)
        for p, value in zip((0.25, 0.5, 0.75), quartiles):
            assert value in lengths[title]
            assert (lengths[title] < value).sum() <= (p + 0.01) * count + 1
            assert (lengths[title] <= value).sum() >= (p - 0.01) * count - 1


def test_rhythm_clusters_converge_and_are_no_worse_than_peak_hour_baseline(
    spark, data_dir, tmp_path
):
    hours_sql = f"""WITH {STORED}
        SELECT sender_user_id, list(hour(send_date)) FROM stored WHERE sender_user_id IN (SELECT id FROM users)
        GROUP BY ALL HAVING count(*) > 100"""
    hourly_counts = {
        user: np.bincount(hours, minlength=24)
        for user, hours in collect_sorted_rows(query_duckdb(data_dir, hours_sql))
    }
    result = collect_sorted_rows(
        insights.author_rhythm_clusters(spark, data_dir, str(tmp_path))
    )
    assert [row[:3] for row in result] == [
        (user, counts.sum(), counts.argmax()) for user, counts in hourly_counts.items()
    ]

    profiles = np.array([counts / counts.sum() for counts in hourly_counts.values()])
    peak_hours, clusters, distances = map(np.array, list(zip(*result))[2:])

    def compute_centroids(labels):
        return {label: profiles[labels == label].mean(axis=0) for label in set(labels)}

    def compute_centroid_distances(labels):
        centroids = compute_centroids(labels)
        return np.linalg.norm(profiles - [centroids[label] for label in labels], axis=1)

    assert set(clusters) <= {0, 1, 2, 3}
    assert np.allclose(distances, compute_centroid_distances(clusters))
    min_distances = np.min(
        [
            np.linalg.norm(profiles - centroid, axis=1)
            for centroid in compute_centroids(clusters).values()
        ],
        axis=0,
    )
    assert np.mean(distances <= min_distances + 1e-12) >= 0.99
    assert (distances**2).sum() <= (
        compute_centroid_distances(peak_hours // 6) ** 2
    ).sum() + 1e-12
    saved_centroids = json.loads((tmp_path / "centres.json").read_text())
    assert all(
        np.allclose(saved_centroids[str(label)], centroid)
        for label, centroid in compute_centroids(clusters).items()
    )


@pytest.mark.parametrize(("scale", "least_area"), [("sf0.01", 0.55), ("sf0.1", 0.6)])
def test_unanswered_prediction_meets_min_auc_on_holdout_days(
    spark, data_root, tmp_path, scale, least_area
):
    result = insights.unanswered_prediction(
        spark, str(data_root / scale), str(tmp_path)
    ).toArrow()
    holdout_days = collect_sorted_rows(
        query_duckdb(
            data_root / scale, f"FROM ({VOICES_SQL}) WHERE day >= '2022-12-01'"
        )
    )
    expected = [
        (chat, day, senders[0], len(set(senders)) == 1)
        for chat, day, senders in holdout_days
    ]
    assert_rows(result.drop_columns("probability"), expected)

    is_unanswered = np.array(result["unanswered"])
    probability = np.array(result["probability"])
    assert ((probability >= 0) & (probability <= 1)).all()
    auc = (
        np.sign(probability[is_unanswered, None] - probability[~is_unanswered]).mean()
        + 1
    ) / 2
    assert auc >= least_area
    assert json.loads((tmp_path / "quality.json").read_text())[
        "area_under_roc"
    ] == pytest.approx(auc, abs=0.005)
    assert LogisticRegressionModel.load(str(tmp_path / "model")).numFeatures > 0


def test_features_do_not_leak_future_messages(spark):
    users = [(1, "Ann"), (2, "Bo")]
    tomorrow = NOON + timedelta(days=1)
    earlier = [text_message(1, "hello"), text_message(2, "anyone?", sent=tomorrow)]
    later = [
        text_message(3, "yes!", sender=2, sent=tomorrow),
        message(4, sent=tomorrow + timedelta(days=1)),
    ]
    before, after = (
        conversation_features(make_history(spark, messages, users=users))
        for messages in (earlier, earlier + later)
    )
    assert collect_sorted_rows(after.drop("unanswered"))[:2] == collect_sorted_rows(
        before.drop("unanswered")
    )


@pytest.mark.parametrize("training_days", [0, 1])
def test_prediction_handles_insufficient_training_data(spark, tmp_path, training_days):
    history = make_history(
        spark,
        [message(n, sent=NOON - timedelta(days=n)) for n in range(training_days + 1)],
    )
    # Using an Observation makes the session non-serializable, so prediction must not send the session to tasks.
    spark.range(1).observe(Observation(), F.count("id")).collect()
    ((*_, probability),) = collect_sorted_rows(
        predict_unanswered(history, NOON.date(), str(tmp_path))
    )
    assert 0 <= probability <= 1


@pytest.mark.parametrize(("scale", "most_error"), [("sf0.01", 1.1), ("sf0.1", 0.95)])
def test_forecast_error_is_bounded_relative_to_naive_baseline(
    spark, data_root, tmp_path, scale, most_error
):
    weekly_sql = f"""WITH {STORED}
        SELECT chat_id, date_trunc('week', send_date)::DATE, count(*) FROM stored
        WHERE chat_id IN (SELECT id FROM chats) GROUP BY ALL"""
    weekly_counts = Counter(
        {
            (chat, week): n
            for chat, week, n in collect_sorted_rows(
                query_duckdb(data_root / scale, weekly_sql)
            )
        }
    )
    last_train_week, *holdout_weeks = (
        max(week for _, week in weekly_counts) - timedelta(weeks=n)
        for n in (4, 3, 2, 1, 0)
    )
    chats = {chat for chat, week in weekly_counts if week <= last_train_week}

    result = insights.chat_volume_forecast(
        spark, str(data_root / scale), str(tmp_path)
    ).toArrow()
    actuals = [
        (chat, week, weekly_counts[chat, week])
        for chat in chats
        for week in holdout_weeks
    ]
    assert_rows(result.drop_columns("predicted"), actuals)
    squared_error = sum(
        (actual - predicted) ** 2
        for *_, actual, predicted in collect_sorted_rows(result)
    )
    baseline_error = sum(
        (actual - weekly_counts[chat, last_train_week]) ** 2
        for chat, _, actual, _ in collect_sorted_rows(result)
    )
    assert (
        min(result["predicted"].to_pylist()) >= 0
        and squared_error <= most_error * baseline_error
    )
    metrics = json.loads((tmp_path / "quality.json").read_text())
    assert (
        metrics["squared_error"],
        metrics["baseline_squared_error"],
    ) == pytest.approx((squared_error, baseline_error))


def test_forecast_excludes_holdout_weeks_from_training(spark, tmp_path):
    train_messages = [
        message(10 * week + n, sent=NOON - timedelta(weeks=week))
        for week in range(4, 14)
        for n in range(3)
    ]
    holdout_spike = [message(1000 + n) for n in range(50)]
    messages = make_df(spark, MESSAGES, train_messages + holdout_spike)
    forecast = backtest_weekly_volume(
        messages, make_df(spark, CHATS, [(1,)]), str(tmp_path)
    )
    assert_rows(
        forecast.select("actual", "predicted"),
        [(0, 3.0), (0, 3.0), (0, 3.0), (50, 3.0)],
    )
