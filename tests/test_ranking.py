"""Check that the skew-resistant ranking helpers match the equivalent window functions."""

import pytest
from pyspark.sql import functions as F

from chatlens.operators import ranking
from tests.comparison import assert_rows, collect_sorted_rows


@pytest.fixture(scope="module")
def rows(spark):
    """Return a skewed DataFrame with about half of its rows in one group and many ties."""
    return spark.range(3000).selectExpr(
        "id", "IF(id % 2 = 0, 0, id % 7) AS g", "id * id % 23 AS a", "id % 3 + 1 AS b"
    )


def test_ranks_and_totals_match_window_functions(rows):
    expected_df = rows.selectExpr(
        "id",
        "rank() OVER (PARTITION BY g ORDER BY a DESC, b DESC)",
        "sum(b) OVER (PARTITION BY g)",
    )
    assert_rows(
        ranking.rank_large_groups(rows, ["g"], "a", "b").select("id", "place", "total"),
        collect_sorted_rows(expected_df),
    )


def test_ranks_are_global_without_group_keys(rows):
    expected_df = rows.selectExpr("id", "rank() OVER (ORDER BY a DESC)")
    assert_rows(
        ranking.rank_large_groups(rows, [], "a").select("id", "place"),
        collect_sorted_rows(expected_df),
    )


def test_row_number_by_slices_matches_window_function(rows):
    numbered_df = ranking.add_row_number_by_slices(
        rows.selectExpr("*", "a DIV 5 AS s"), ["g"], "s", ["a", "id"]
    )
    expected_df = rows.selectExpr(
        "id", "row_number() OVER (PARTITION BY g ORDER BY a, id)"
    )
    assert_rows(numbered_df.select("id", "position"), collect_sorted_rows(expected_df))


def test_global_row_number_spans_range_partitions(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    numbered_df = ranking.add_global_row_number(session.range(1000), [F.desc("id")])
    assert_rows(numbered_df, [(row_id, 1000 - row_id) for row_id in range(1000)])


def test_rank_by_ranges_handles_skewed_group_with_high_cardinality_values(rows):
    means_df = rows.withColumn(
        "mean", F.expr("IF(id % 5 = 0, double('infinity'), id DIV 4 / 7)")
    )
    expected_df = means_df.selectExpr(
        "id", "rank() OVER (PARTITION BY g ORDER BY mean DESC)"
    )
    assert_rows(
        ranking.rank_by_ranges(means_df, ["g"], "mean", F.rint("mean")).select(
            "id", "place"
        ),
        collect_sorted_rows(expected_df),
    )
