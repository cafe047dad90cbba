"""Helpers for skewed joins between a very large table and a much smaller lookup table."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SALTS = 16


def salted_join(
    df: DataFrame,
    lookup: DataFrame,
    join_keys: Sequence[str],
    salt_by: str,
    how: str = "inner",
) -> DataFrame:
    """Join ``df`` to a lookup with one row per key, salting the join keys with a hash of the ``salt_by`` column.

    Adaptive query execution splits a skewed key only if both sides are shuffled for the join and no downstream
    operator reuses that shuffle. This does not hold when the lookup was grouped by the same keys. Salting
    distributes the key and restores both conditions, so Spark can split it further.
    """
    salted = df.withColumn("salt", F.expr(f"pmod(hash({salt_by}), {SALTS})"))
    # Unlike explode, unpivot scales Spark's size estimate, so replicated rows count toward the broadcast threshold.
    lookup_with_salts = lookup.selectExpr(
        "*", *(f"{salt} AS salt_{salt}" for salt in range(SALTS))
    )
    replicated_lookup = lookup_with_salts.unpivot(
        lookup.columns, None, "copy", "salt"
    ).drop("copy")
    return salted.join(replicated_lookup, [*join_keys, "salt"], how).drop("salt")


def reset_partitioning(lookup: DataFrame) -> DataFrame:
    """Reset an aggregate's partitioning. This is a cheaper skew fix than salting if the join's shuffle is not reused."""
    return lookup.hint("rebalance")
