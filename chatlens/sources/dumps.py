"""Batch and streaming access to raw feed dumps in JSON Lines or Parquet format."""

from pyspark.sql import DataFrame, SparkSession

from chatlens.schemas import Table
from chatlens.sources.folders import HadoopFolder
from chatlens.sources.tables import read_table

# Corrupt record column: lines that do not match the schema are quarantined instead of failing the job.
RAW_LINE = "raw_line"

JSON_OUTPUT_OPTIONS = {
    "timeZone": "UTC",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
}
_JSON_INPUT_OPTIONS = {
    "timeZone": "UTC",
    "mode": "PERMISSIVE",
    "columnNameOfCorruptRecord": RAW_LINE,
}


def json_lines_path(dump_dir: str, feed: Table) -> str:
    return f"{dump_dir}/{feed.name}.jsonl"


def read_dump(spark: SparkSession, dump_dir: str, feed: Table) -> DataFrame:
    """Read ``<feed>.jsonl`` from the dump directory, falling back to ``<feed>.parquet`` if it is missing."""
    if not HadoopFolder(spark, dump_dir).contains(f"{feed.name}.jsonl"):
        return read_table(spark, dump_dir, feed)
    reader = spark.read.schema(f"{feed.ddl}, {RAW_LINE} string").options(
        **_JSON_INPUT_OPTIONS
    )
    return reader.json(json_lines_path(dump_dir, feed))


def write_json_lines(df: DataFrame, path: str) -> None:
    """Append records to a JSON Lines directory, with microsecond timestamp precision."""
    df.write.mode("append").options(**JSON_OUTPUT_OPTIONS).json(path)


def read_landing_stream(
    spark: SparkSession,
    landing_dir: str,
    table: Table,
    file_format: str = "json",
    max_files: int | None = None,
) -> DataFrame:
    """Stream ``json`` or ``parquet`` files recursively, oldest first, up to ``max_files`` per micro-batch."""
    reader = spark.readStream.format(file_format).option("recursiveFileLookup", True)
    if file_format == "json":
        reader = reader.schema(f"{table.ddl}, {RAW_LINE} string").options(
            **_JSON_INPUT_OPTIONS
        )
    else:
        reader = reader.schema(table.ddl)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    return reader.load(landing_dir)
