"""Shared DataFrame helpers for the corpus operators."""

import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Observation, SparkSession, Window
from pyspark.sql import functions as F

from chatlens.sources.scratch import ScratchFolder

# Each row holds a few ids or one word, so a broadcast is at most tens of megabytes.
MAX_BROADCAST_ROWS = 500_000

_LEAN_SETTINGS = {
    # Delete shuffle files as soon as the write finishes instead of waiting for garbage collection.
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    # The default batch of 10,000 texts would use tens of megabytes per worker in both the JVM and Python.
    "spark.sql.execution.arrow.maxBytesPerBatch": "6m",
}


class MaterializedTable(NamedTuple):
    """A table in the shared scratch folder, with its row count and any metrics observed during the write."""

    rows: DataFrame
    size: int
    measures: dict

    def lookup(self, part: DataFrame | None = None) -> DataFrame:
        """Return the rows, or the subset ``part``, for use in a join, with a broadcast hint if the table is small."""
        rows = self.rows if part is None else part
        return F.broadcast(rows) if self.size <= MAX_BROADCAST_ROWS else rows


class Workspace(ScratchFolder):
    """Intermediate tables for one operator run, kept until the application ends or the ``with`` block exits."""

    def __enter__(self) -> "Workspace":
        return self

    def __exit__(self, *exc_info) -> None:
        self.discard()

    def store(self, rows: DataFrame, **measures: Column) -> MaterializedTable:
        """Write the rows and read them back, computing the aggregates in ``measures`` in the same pass."""
        path = self.path(uuid.uuid4().hex)
        observation = Observation()
        aggregates = [
            column.alias(name)
            for name, column in {"size": F.count("*"), **measures}.items()
        ]
        with lean_write(self.spark):
            rows.observe(observation, *aggregates).write.parquet(path)
        return MaterializedTable(
            self.spark.read.schema(rows.schema).parquet(path),
            observation.get["size"],
            observation.get,
        )


@contextmanager
def lean_write(spark: SparkSession) -> Iterator[None]:
    """Temporarily apply settings that reduce a write's disk and memory usage without affecting its results."""
    original_conf = {key: spark.conf.get(key) for key in _LEAN_SETTINGS}
    try:
        for key, value in _LEAN_SETTINGS.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in original_conf.items():
            spark.conf.set(key, value)


def temp_column_name(prefix: str) -> str:
    """Return a unique column name that will not collide with the caller's columns."""
    return f"{prefix}_{uuid.uuid4().hex[:12]}"


def deduplicate_by_id(
    rows: DataFrame, id_column: str = "doc_id", content: str = "text"
) -> DataFrame:
    """Drop rows with a null id and keep the row with the greatest ``content`` for each id.

    Ties are broken by the greatest JSON encoding of the other columns, so a retried task keeps the same row.
    The id column is checked first, so content is shuffled only if there are duplicates.
    """
    rows = rows.where(F.col(id_column).isNotNull())
    if not rows.groupBy(id_column).count().where(F.col("count") > 1).count():
        return rows
    rank = temp_column_name("rank")
    tiebreaker = temp_column_name("others")
    with_tiebreaker = rows.withColumn(
        tiebreaker, F.to_json(F.struct("*").dropFields(content), {"timeZone": "UTC"})
    )
    window = Window.partitionBy(id_column).orderBy(
        F.desc_nulls_last(content), F.desc(tiebreaker)
    )
    return (
        with_tiebreaker.withColumn(rank, F.row_number().over(window))
        .where(F.col(rank) == 1)
        .drop(rank, tiebreaker)
    )


def text_or_empty() -> Column:
    return F.coalesce(F.col("text").cast("string"), F.lit(""))


def document_texts(docs: DataFrame) -> DataFrame:
    """Return one row per document with only a non-null ``doc_id`` and ``text``."""
    return deduplicate_by_id(
        docs.select(F.col("doc_id").cast("long"), text_or_empty().alias("text"))
    )


def clean_labels(labels: DataFrame, column: str) -> DataFrame:
    """Return a ``label`` of 0 or 1 per ``doc_id``. Other values are dropped, and conflicting labels resolve to 1."""
    label = F.col(column).cast("int")
    valid_labels = labels.where(F.col("doc_id").isNotNull() & label.isin(0, 1))
    return valid_labels.groupBy(F.col("doc_id").cast("long").alias("doc_id")).agg(
        F.max(label).alias("label")
    )


def deterministic_uniform(id_column: str, seed: int = 0) -> Column:
    """Hash the id and seed to a pseudorandom number in [0, 1) that is stable across task retries."""
    return F.shiftrightunsigned(F.xxhash64(id_column, F.lit(seed)), 11) / F.lit(
        float(2**53)
    )


def bounded_sample(rows: DataFrame, id_column: str, limit: int) -> DataFrame:
    """Return a uniform sample of at most ``limit`` rows that does not depend on partitioning."""
    fraction = (1.1 * limit + 100) / max(rows.count(), 1)
    return (
        rows.where(deterministic_uniform(id_column) < fraction)
        .orderBy(deterministic_uniform(id_column), id_column)
        .limit(limit)
    )
