"""Run streaming queries that commit each micro-batch to an archive."""

from collections.abc import Callable, Iterator, Mapping
from contextlib import contextmanager, suppress
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from chatlens.sources.archive import Archive, ConcurrentCommitError
from chatlens.sources.scratch import ScratchFolder

BatchJob = Callable[[Archive, DataFrame], object]

# Maximum attempts to process a batch when its commit conflicts with another job or stream.
MAX_COMMIT_ATTEMPTS = 10

_STATE_STORE = "spark.sql.streaming.stateStore"
_ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


@dataclass(frozen=True)
class StreamTarget:
    """Archive location, checkpoint location and trigger settings for a stream.

    With a trigger interval ``every``, such as ``"1 minute"``, the stream runs until stopped. Otherwise it processes
    all available data and terminates. ``state_partitions`` is fixed on the first run and defaults to the number of
    shuffle partitions.
    """

    archive_dir: str
    checkpoint_dir: str
    every: str | None = None
    state_partitions: int | None = None


def start_stream(
    stream_df: DataFrame,
    target: StreamTarget,
    commit_batch: BatchJob,
    output_mode: str = "append",
) -> StreamingQuery:
    """Start a query that passes each micro-batch to ``commit_batch``, which must commit once and be idempotent.

    Spark replays the last batch on restart, so idempotency gives exactly-once results. Each batch is materialized
    first, so it is computed only once and downstream operations are planned as a batch job, with accurate size
    statistics and adaptive query execution.
    """
    spark = stream_df.sparkSession

    def process_batch(batch_df: DataFrame, _batch_id: int) -> None:
        scratch = ScratchFolder(spark)
        try:
            _commit_with_retry(
                target.archive_dir, scratch, commit_batch, scratch.materialize(batch_df)
            )
        finally:
            scratch.discard()

    # State never expires because data can arrive arbitrarily late. RocksDB keeps it off the JVM heap.
    settings = {
        f"{_STATE_STORE}.providerClass": spark.conf.get(
            f"{_STATE_STORE}.providerClass", None
        )
        or _ROCKSDB,
        f"{_STATE_STORE}.rocksdb.changelogCheckpointing.enabled": "true",
    }
    if target.state_partitions:
        settings["spark.sql.shuffle.partitions"] = str(target.state_partitions)
    trigger_options = (
        {"processingTime": target.every} if target.every else {"availableNow": True}
    )
    writer = stream_df.writeStream.outputMode(output_mode).option(
        "checkpointLocation", target.checkpoint_dir
    )
    with _session_settings(spark, settings):
        return writer.trigger(**trigger_options).foreachBatch(process_batch).start()


def _commit_with_retry(
    archive_dir: str,
    scratch: ScratchFolder,
    commit_batch: BatchJob,
    batch_df: DataFrame,
) -> None:
    for _ in range(MAX_COMMIT_ATTEMPTS):
        with suppress(ConcurrentCommitError):
            commit_batch(Archive(scratch.spark, archive_dir, scratch), batch_df)
            return
    raise ConcurrentCommitError(
        f"other writers changed {archive_dir} during {MAX_COMMIT_ATTEMPTS} attempts in a row"
    )


@contextmanager
def _session_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily override session settings. A stream copies them at startup, so they can be restored afterwards."""
    original_settings = {key: spark.conf.get(key, None) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_settings.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)
