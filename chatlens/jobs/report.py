"""The activity and conversation report on the most active chat, written as a folder of Parquet tables."""

import uuid
from collections.abc import Callable, Mapping
from dataclasses import dataclass, replace
from datetime import UTC, datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chatlens.jobs.aliases import AliasVault
from chatlens.operators import authors, conversations, lengths
from chatlens.operators.history import History, sum_message_counts
from chatlens.operators.pseudonyms import CHAT, extract_original_names, pseudonymize
from chatlens.schemas import ARCHIVE_TABLES
from chatlens.session import run_concurrently
from chatlens.sources.archive import Archive
from chatlens.sources.folders import HadoopFolder
from chatlens.sources.tables import write_result

Tables = dict[str, DataFrame]


@dataclass(frozen=True)
class Report:
    """The output folder and written tables of one report run."""

    folder: str
    tables: Tables


def write_report(
    archive: Archive,
    output_dir: str,
    vault: AliasVault | None,
    title_pattern: str = "%",
    pseudonyms: bool = True,
    time_zone: str = "UTC",
) -> Report:
    """Rank the chats whose title matches the pattern and report on the one with the most messages.

    Each run writes a new timestamped folder under ``output_dir`` and adds a ``_SUCCESS`` marker on completion.
    With ``pseudonyms``, names and titles are replaced up front, so the originals cannot leak into the output.
    """
    if pseudonyms and vault is None:
        raise ValueError("a pseudonymised report needs a vault for its alias map")
    history = History.of(*map(archive.read, ARCHIVE_TABLES), time_zone=time_zone)
    ranking = archive.scratch.materialize(
        authors.chat_ranking(history.titled_like(title_pattern))
    )
    top_chat = ranking.where("position = 1").first()

    # Scan the archive once more for this chat only, keeping text lengths instead of the full text.
    chat = history.titled(top_chat.chat_title if top_chat else None)
    message_columns = [
        "chat_id",
        "id",
        "send_date",
        "sender_user_id",
        "content_type",
        "text_length",
    ]
    messages = archive.scratch.materialize(
        chat.with_dimensions("text_length").select(*message_columns)
    )
    chat_authors = chat.authors.join(
        messages.select("sender_user_id").distinct(), "sender_user_id", "left_semi"
    )
    chat = replace(chat, messages=messages, authors=chat_authors)
    if pseudonyms:
        aliases = vault.extend(extract_original_names(replace(chat, chats=ranking)))
        chat, ranking = vault.hide(chat), pseudonymize(
            ranking, aliases, {"chat_title": CHAT}
        )

    activity, length_counts, sizes, openings = archive.scratch.materialize_all(
        chat.author_tally("day_number", "hour", "content_type"),
        sum_message_counts(chat.author_tally("text_length"), "name", "text_length"),
        conversations.conversation_sizes(chat.author_tally("conversation_day")),
        conversations.daily_openings(chat),
    )
    folder = HadoopFolder(
        archive.spark,
        f"{output_dir}/{datetime.now(UTC):%Y%m%dT%H%M%SZ}-{uuid.uuid4().hex[:6]}",
    )
    write = partial(_write_tables, archive.spark, folder.uri)
    tables = write(
        {
            "chat_ranking": lambda: ranking,
            "author_counts": partial(authors.author_counts, activity),
            "weekday_counts": partial(authors.weekday_counts, activity),
            "weekday_hours": partial(authors.weekday_hour_heatmap, activity),
            "author_weekdays": partial(authors.author_weekdays, activity),
            "author_hours": partial(authors.author_hours, activity),
            "content_type_counts": partial(authors.content_type_counts, activity),
            "author_content_types": partial(authors.author_content_types, activity),
            "content_type_leaders": partial(authors.content_type_leaders, activity),
            "text_length_histogram": partial(lengths.length_histogram, length_counts),
            "text_length_boxplot": partial(lengths.length_boxplot, length_counts),
            "conversation_sizes": lambda: sizes,
            "conversation_histogram": partial(
                conversations.conversation_histogram, sizes
            ),
            "conversation_stats": partial(conversations.conversation_stats, sizes),
            "opening_pair_counts": partial(conversations.opening_pair_counts, openings),
            "responder_pair_counts": partial(
                conversations.responder_pair_counts, openings
            ),
            "starter_counts": partial(conversations.starter_counts, openings),
            "responder_counts": partial(conversations.responder_counts, openings),
            "unanswered_rate": partial(conversations.unanswered_rate, openings),
        }
    )
    tables |= write(
        {
            "author_summary": partial(_build_author_summary, tables),
            "headline": partial(_build_headline_metrics, tables),
        }
    )
    folder.create_text("_SUCCESS", "")
    return Report(folder.uri, tables)


def _write_tables(
    spark: SparkSession, folder: str, builders: Mapping[str, Callable[[], DataFrame]]
) -> Tables:
    def write_table(name: str) -> DataFrame:
        return write_result(builders[name](), f"{folder}/{name}")

    return dict(
        zip(
            builders,
            run_concurrently(spark, [partial(write_table, name) for name in builders]),
        )
    )


def _build_author_summary(tables: Tables) -> DataFrame:
    """Return one row per author with the key metrics from the other tables."""
    metrics = {
        "text_length_boxplot": ("name", "mean_length"),
        "starter_counts": ("starter AS name", "n_days AS days_started"),
        "unanswered_rate": ("starter AS name", "n_single AS days_unanswered"),
        "responder_counts": ("responder AS name", "n_days AS days_answered"),
    }
    summary = tables["author_counts"].join(tables["conversation_stats"], "chat_title")
    for table, columns in metrics.items():
        summary = summary.join(tables[table].selectExpr(*columns), "name", "left")
    day_columns = ["days_started", "days_unanswered", "days_answered"]
    return summary.fillna(0, day_columns).select(
        "chat_title",
        "name",
        "message_count",
        "active",
        "mean_length",
        *day_columns,
        "total_convos",
        "median_convo_length",
    )


def _build_headline_metrics(tables: Tables) -> DataFrame:
    """Return the metrics quoted in the report text as a single row, or no rows if no title has messages."""
    top_chats = tables["chat_ranking"].where("position <= 2")
    top_chats = top_chats.selectExpr(
        "max(chat_title) FILTER (WHERE position = 1) AS chat_title",
        "max(message_count) FILTER (WHERE position = 1) AS top_count",
        "max(chat_title) FILTER (WHERE position = 2) AS second_title",
        "max(message_count) FILTER (WHERE position = 2) AS second_count",
    )
    metrics = {
        "author_counts": "count_if(active) AS active_authors",
        "weekday_counts": "min_by(day_of_week, struct(place, day_number)) AS heaviest_day",
        "content_type_counts": "min_by(content_type, struct(place, content_type IS NULL, content_type)) AS top_type",
    }
    headline = top_chats.where("chat_title IS NOT NULL").join(
        tables["conversation_stats"], "chat_title", "left"
    )
    for table, metric in metrics.items():
        headline = headline.join(
            tables[table].groupBy("chat_title").agg(F.expr(metric)),
            "chat_title",
            "left",
        )
    return headline.selectExpr(
        "chat_title AS top_title",
        "top_count",
        "second_title",
        "second_count",
        "coalesce(active_authors, 0) AS active_authors",
        "heaviest_day",
        "top_type AS top_content_type",
        "coalesce(total_convos, 0) AS total_convos",
        "mean_convo_length",
    )
