"""Prune scans of very large tables to the keys present in a batch."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

# Maximum number of keys to broadcast.
MAX_BROADCAST_KEYS = 500_000

# Maximum distinct values of the leading key column to push down as an IN list, and as per-value range predicates.
MAX_PUSHED_VALUES = 10_000
MAX_PUSHED_RANGES = 64


class KeyFilter:
    """Filters a table by a batch's ``key`` values. Key columns must be fixed-width, and the first an integer.

    Key ranges are pushed down to the scan, which can then skip most of a table clustered by that key. Small key
    sets are broadcast to avoid shuffling the table; larger ones use a regular join.
    """

    def __init__(self, batch_df: DataFrame, key: Sequence[str]):
        self._key = list(key)
        keys_df = batch_df.select(*key).dropna()
        self._integers = [
            name for name, dtype in keys_df.dtypes if dtype.endswith("int")
        ]
        range_exprs = [
            F.expr(f"array(min({name}), max({name})) AS {name}_range")
            for name in self._integers
        ]
        agg_exprs = F.expr("count(*) AS size"), *range_exprs
        key_stats = keys_df.groupBy(key[0]).agg(*agg_exprs).take(MAX_PUSHED_VALUES + 1)
        if len(key_stats) > MAX_PUSHED_VALUES:
            key_stats = keys_df.agg(*agg_exprs).collect()
            self._in_range = self._spanning(key_stats)
        elif len(key_stats) > MAX_PUSHED_RANGES:
            values = ", ".join(f"{row[0]}L" for row in key_stats)
            self._in_range = f"{key[0]} IN ({values}) AND {self._spanning(key_stats)}"
        else:
            self._in_range = (
                " OR ".join(self._spanning([row]) for row in key_stats) or "false"
            )
        self._keys = (
            F.broadcast(keys_df)
            if sum(row.size for row in key_stats) <= MAX_BROADCAST_KEYS
            else keys_df
        )

    def __call__(self, df: DataFrame) -> DataFrame:
        """Return the rows that match one of the batch's keys."""
        return df.where(self._in_range).join(self._keys, self._key, "left_semi")

    def _spanning(self, key_stats: list[Row]) -> str:
        bounds = {
            name: [bound for row in key_stats for bound in row[f"{name}_range"]]
            for name in self._integers
        }
        return " AND ".join(
            f"{name} >= {min(values)}L AND {name} <= {max(values)}L"
            for name, values in bounds.items()
        )
