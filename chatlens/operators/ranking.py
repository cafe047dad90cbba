"""Ranking and row numbering that remain distributed when group sizes are heavily skewed."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from chatlens.sources.scratch import checkpoint


def top_n_per_group(
    df: DataFrame,
    group_cols: Sequence[str],
    order_by: Sequence[Column | str],
    keep: int = 1,
) -> DataFrame:
    """Return the first ``keep`` rows of each group, numbered by ``position``.

    Spark applies the window group limit both before and after the shuffle, so each input partition shuffles at
    most ``keep`` rows per group.
    """
    position = F.row_number().over(Window.partitionBy(*group_cols).orderBy(*order_by))
    return df.withColumn("position", position).where(f"position <= {keep:d}")


def rank_small_groups(
    df: DataFrame, group_cols: Sequence[str], measure: str
) -> DataFrame:
    """Add each row's descending rank by ``measure`` (``place``) and the group sum (``total``).

    Each group is sorted in a single task, so use this only for low-cardinality dimensions such as calendar fields.
    """
    group_window = Window.partitionBy(*group_cols)
    rank = F.rank().over(group_window.orderBy(F.desc(measure))).cast("bigint")
    return df.withColumns({"place": rank, "total": F.sum(measure).over(group_window)})


def rank_large_groups(
    df: DataFrame, group_cols: Sequence[str], *measures: str
) -> DataFrame:
    """Add each row's descending rank by ``measures`` (``place``) and the group sum of the last one (``total``).

    Tied rows share a rank, so only the distinct values are sorted and the ranks are joined back.
    Counts that sum to N have fewer than sqrt(2N) distinct values, regardless of group size.
    Measures must not be null.
    """
    value_counts = df.groupBy(*group_cols, *measures).agg(F.expr("count(*) AS tied"))
    partition_clause = f"PARTITION BY {', '.join(group_cols)}" if group_cols else ""
    order_by = ", ".join(f"{measure} DESC" for measure in measures)
    ranks = value_counts.selectExpr(
        *group_cols,
        *measures,
        f"sum(tied) OVER ({partition_clause} ORDER BY {order_by}) - tied + 1 AS place",
        f"sum(tied * {measures[-1]}) OVER ({partition_clause}) AS total",
    )
    return df.join(ranks, [*group_cols, *measures], "left")


def rank_by_ranges(
    df: DataFrame, group_cols: Sequence[str], measure: str, range_expr: Column
) -> DataFrame:
    """Add each row's descending rank (``place``) by a high-cardinality measure.

    ``range_expr`` must be non-decreasing in the measure and bucket it into a bounded number of ranges. Each range is
    sorted independently and offset by the row count of all higher ranges. The measure must not be null.
    """
    value_counts = (
        df.groupBy(*group_cols, measure)
        .agg(F.expr("count(*) AS tied"))
        .withColumn("range", range_expr)
    )
    cumulative_window = Window.partitionBy(*group_cols).orderBy(F.desc("range"))
    range_sizes = value_counts.groupBy(*group_cols, "range").agg(
        F.expr("sum(tied) AS size")
    )
    offsets = range_sizes.select(
        *group_cols,
        "range",
        (F.sum("size").over(cumulative_window) - F.col("size")).alias("above"),
    )
    offset_in_range = F.sum("tied").over(
        Window.partitionBy(*group_cols, "range").orderBy(F.desc(measure))
    ) - F.col("tied")
    rank = (F.col("above") + offset_in_range + 1).alias("place")
    ranks = value_counts.join(offsets, [*group_cols, "range"], "left").select(
        *group_cols, measure, rank
    )
    return df.join(ranks, [*group_cols, measure], "left")


def sort_for_display(df: DataFrame) -> DataFrame:
    """Sort by ``chat_title`` and ``place``, where present, then by the remaining columns.

    Operators leave sorting to the caller because it requires a shuffle that a downstream join or write would waste.
    """
    leading_cols = [
        column for column in ("chat_title", "place") if column in df.columns
    ]
    return df.orderBy(*map(F.asc_nulls_last, dict.fromkeys(leading_cols + df.columns)))


def add_row_number_by_slices(
    df: DataFrame,
    group_cols: Sequence[str],
    slice_col: str,
    order_by: Sequence[Column | str],
) -> DataFrame:
    """Add a row number (``position``) within each group without sorting a whole group in one task.

    ``slice_col`` must split each group into a bounded number of contiguous slices consistent with ``order_by``.
    Each slice is numbered independently and offset by the row count of the preceding slices.
    """
    slice_keys = [*group_cols, slice_col]
    cumulative_window = Window.partitionBy(*group_cols).orderBy(slice_col)
    slice_sizes = df.groupBy(*slice_keys).count()
    offsets = slice_sizes.select(
        *slice_keys,
        (F.sum("count").over(cumulative_window) - F.col("count")).alias("rows_before"),
    )
    position = F.row_number().over(
        Window.partitionBy(*slice_keys).orderBy(*order_by)
    ) + F.col("rows_before")
    return (
        df.join(offsets, slice_keys, "left")
        .withColumn("position", position)
        .drop("rows_before")
    )


def add_global_row_number(df: DataFrame, order_by: Sequence[Column | str]) -> DataFrame:
    """Add a global row number (``position``), using range partitions as slices.

    Range boundaries are sampled, so the partitions are checkpointed to keep them stable if an executor is lost.
    """
    partitioned = checkpoint(
        df.repartitionByRange(*order_by).withColumn(
            "sort_range", F.spark_partition_id()
        )
    )
    return add_row_number_by_slices(partitioned, [], "sort_range", order_by).drop(
        "sort_range"
    )
