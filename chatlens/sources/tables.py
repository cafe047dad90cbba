"""Parquet I/O for data directories with one ``<table>.parquet`` file or directory per table."""

from pyspark.sql import DataFrame, SparkSession

from chatlens.schemas import Table


def table_path(data_dir: str, table: Table) -> str:
    return f"{data_dir}/{table.name}.parquet"


def read_table(spark: SparkSession, data_dir: str, table: Table) -> DataFrame:
    """Read a table with its declared schema to avoid schema inference from Parquet footers."""
    return spark.read.schema(table.ddl).parquet(table_path(data_dir, table))


def read_tables(spark: SparkSession, data_dir: str, *tables: Table) -> list[DataFrame]:
    return [read_table(spark, data_dir, table) for table in tables]


def write_result(df: DataFrame, path: str) -> DataFrame:
    """Write a DataFrame to a new Parquet directory and read it back."""
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
