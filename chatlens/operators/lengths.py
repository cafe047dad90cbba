"""Text message length statistics, in code points. Null texts have no length and are excluded from means."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from chatlens.functions.text import TEXT_MESSAGE
from chatlens.operators.authors import ACTIVE_AUTHOR_THRESHOLD, active_author_counts
from chatlens.operators.history import NAME_COLUMNS, History, sum_message_counts
from chatlens.operators.lookups import salted_join
from chatlens.operators.ranking import rank_by_ranges

# Whiskers extend to the most extreme length within this many interquartile ranges of the box.
WHISKER_IQR_MULTIPLIER = 1.5

# Mean lengths are ranked in log-scale buckets, each about one percent wide.
_LENGTH_BUCKET_WIDTH = 0.01

_IS_TEXT = f"content_type = '{TEXT_MESSAGE}'"
_MEAN_LENGTH = "try_divide(sum(text_chars), sum(text_count)) AS mean_length"
_QUARTILES = "array(0.25D, 0.5D, 0.75D)"
_QUARTILE_COLUMNS = (
    "quartiles[0] AS q1",
    "quartiles[1] AS median",
    "quartiles[2] AS q3",
)


def text_lengths(history: History) -> DataFrame:
    """Return every text message with its author's names and its length."""
    texts = history.where(_IS_TEXT).authored("text_length")
    return texts.select("chat_id", "id", "chat_title", *NAME_COLUMNS, "text_length")


def mean_length_ranking(history: History) -> DataFrame:
    """Rank each chat's users by mean text length, descending. Users whose texts are all null rank first."""
    tally = history.where(_IS_TEXT).author_tally(text_totals=True)
    means = tally.groupBy("chat_title", *NAME_COLUMNS).agg(F.expr(_MEAN_LENGTH))
    sortable = means.withColumn(
        "sort_length", F.expr("coalesce(mean_length, double('infinity'))")
    )
    ranked = rank_by_ranges(
        sortable,
        ["chat_title"],
        "sort_length",
        F.rint(F.log1p("sort_length") / _LENGTH_BUCKET_WIDTH),
    )
    return ranked.select("chat_title", *NAME_COLUMNS, "mean_length", "place")


def author_mean_lengths(tally: DataFrame) -> DataFrame:
    """Compute each author's ``user_message_count`` (all types) and ``mean_length`` from a tally with text totals."""
    total = F.expr("sum(message_count) AS user_message_count")
    return tally.groupBy("chat_title", "name").agg(total, F.expr(_MEAN_LENGTH))


def text_lengths_with_mean(
    history: History, active_above: int = ACTIVE_AUTHOR_THRESHOLD
) -> DataFrame:
    """Return every text message from an active author with its length and the author's mean length."""
    means = author_mean_lengths(history.author_tally(text_totals=True))
    active_authors = means.where(f"user_message_count > {active_above:d}")
    texts = salted_join(
        history.where(_IS_TEXT).authored("text_length"),
        active_authors,
        ["chat_title", "name"],
        "id",
    )
    return texts.select(
        "chat_id",
        "id",
        "chat_title",
        "name",
        "text_length",
        "mean_length",
        "user_message_count",
    )


def length_histogram(
    tally: DataFrame, active_above: int = ACTIVE_AUTHOR_THRESHOLD
) -> DataFrame:
    """Count texts per active author and length, from a tally grouped by ``text_length``."""
    return active_author_counts(tally, "text_length", active_above=active_above).where(
        "text_length IS NOT NULL"
    )


def length_boxplot(
    tally: DataFrame, active_above: int = ACTIVE_AUTHOR_THRESHOLD
) -> DataFrame:
    """Compute exact quartiles, whiskers and mean per active author, from a tally grouped by ``text_length``.

    Lengths are pre-aggregated into frequencies, so an author's group size is bounded by the maximum text length.
    """
    stats = length_histogram(tally, active_above).groupBy(
        "chat_title", "name", "user_message_count"
    )
    stats = stats.agg(
        F.expr("sum(text_length * message_count) / sum(message_count) AS mean_length"),
        F.expr(f"percentile(text_length, {_QUARTILES}, message_count) AS quartiles"),
        F.expr("collect_list(text_length) AS lengths"),
    )
    whisker_range = f"{WHISKER_IQR_MULTIPLIER}D * (q3 - q1)"
    stats = stats.selectExpr("*", *_QUARTILE_COLUMNS).withColumn(
        "inliers",
        F.expr(
            f"filter(lengths, n -> n >= q1 - {whisker_range} AND n <= q3 + {whisker_range})"
        ),
    )
    return stats.selectExpr(
        "chat_title",
        "name",
        "array_min(inliers) AS low",
        "q1",
        "median",
        "q3",
        "array_max(inliers) AS high",
        "mean_length",
        "user_message_count",
    )


def approx_length_quartiles(history: History) -> DataFrame:
    """Compute text length quartiles per chat using the nearest-rank method, without interpolation.

    Length histograms are mergeable like quantile sketches, but can be built before joining senders and titles.
    """
    texts = history.where(f"{_IS_TEXT} AND message_text IS NOT NULL")
    chat_window = Window.partitionBy("chat_title")
    cumulative_counts = sum_message_counts(
        texts.author_tally("text_length"), "text_length"
    ).withColumns(
        {
            "text_count": F.sum("message_count").over(chat_window),
            "up_to_here": F.sum("message_count").over(
                chat_window.orderBy("text_length")
            ),
        }
    )
    quartiles = (
        F.expr(
            f"min(text_length) FILTER (WHERE 4 * up_to_here >= {quartile} * text_count) AS {name}"
        )
        for quartile, name in enumerate(("q1", "median", "q3"), 1)
    )
    return cumulative_counts.groupBy("chat_title", "text_count").agg(*quartiles)


def verbosity_correlation(
    tally: DataFrame, active_above: int = ACTIVE_AUTHOR_THRESHOLD
) -> DataFrame:
    """Compute the Pearson correlation between authors' message counts and mean text lengths, per chat.

    It is reported for all authors with a text and for active authors, and is null if either variable is constant.
    """

    def build_measures(condition: str, count_alias: str, corr_alias: str) -> list[str]:
        x = f"IF({condition}, user_message_count, NULL)"
        y = f"IF({condition}, mean_length, NULL)"
        pearson = f"try_divide(covar_pop({x}, {y}), stddev_pop({x}) * stddev_pop({y}))"
        has_variance = f"min({x}) < max({x}) AND min({y}) < max({y})"
        return [
            f"count({x}) AS {count_alias}",
            f"IF({has_variance}, round({pearson}, 6), NULL) AS {corr_alias}",
        ]

    measures = build_measures("true", "author_count", "correlation")
    measures += build_measures(
        f"user_message_count > {active_above:d}", "active_count", "active_correlation"
    )
    text_authors = author_mean_lengths(tally).where("mean_length IS NOT NULL")
    return text_authors.groupBy("chat_title").agg(*map(F.expr, measures))
