"""JDBC access to an archive stored in a relational database."""

import uuid
from collections.abc import Iterator, Mapping
from contextlib import closing, contextmanager
from dataclasses import dataclass, field, replace

from pyspark.sql import DataFrame, SparkSession

from chatlens.schemas import MESSAGES, Table

_JDBC = "org.apache.spark.sql.execution.datasources.jdbc"


@dataclass(frozen=True)
class Database:
    """Connection settings. ``properties`` are Spark's JDBC options, such as ``user`` and ``password``."""

    url: str
    properties: Mapping[str, str] = field(default_factory=dict, repr=False)
    connections: int = 8
    rows_per_trip: int = 10_000

    def read(self, spark: SparkSession, table: Table) -> DataFrame:
        """Read a table over parallel connections, with predicate pushdown and column pruning.

        Messages are partitioned by time, so even the largest chat is spread across all connections.
        """
        split_col = "send_date" if table is MESSAGES else table.key[0]
        bounds_query = f'SELECT min("{split_col}") AS low, max("{split_col}") AS high FROM {table.name}'
        low, high = (
            self._load(spark, query=bounds_query)
            .selectExpr("string(low)", "string(high)")
            .first()
        )
        opts = {
            "partitionColumn": split_col,
            "lowerBound": low,
            "upperBound": high,
            "numPartitions": self.connections,
        }
        return self._load(
            spark, dbtable=table.name, **(opts if low != high else {})
        ).select(*table.columns)

    def write(self, table: Table, df: DataFrame, mode: str = "append") -> None:
        """Write a DataFrame to a table using the given Spark save mode."""
        options = {
            "dbtable": table.name,
            "numPartitions": self.connections,
            "batchsize": self.rows_per_trip,
        }
        writer = df.select(*table.columns).write.format("jdbc").mode(mode)
        writer.options(**{"url": self.url, **options, **self.properties}).save()

    def create(self, spark: SparkSession, table: Table) -> None:
        """Create the table if missing, with primary key and NOT NULL constraints and dialect-specific types."""
        with self._connection(spark, table) as (connection, options, dialect):
            jdbc_utils = getattr(spark._jvm, f"{_JDBC}.JdbcUtils")
            if jdbc_utils.tableExists(connection, options):
                return
            column_defs = []
            for column in (
                getattr(spark._jvm, "org.apache.spark.sql.types.StructType")
                .fromDDL(table.ddl)
                .fields()
            ):
                sql_type = jdbc_utils.getJdbcType(
                    column.dataType(), dialect
                ).databaseTypeDefinition()
                constraint = (
                    " NOT NULL" if column.name() in table.key + table.required else ""
                )
                column_defs.append(
                    f"{dialect.quoteIdentifier(column.name())} {sql_type}{constraint}"
                )
            primary_key = ", ".join(map(dialect.quoteIdentifier, table.key))
            connection.createStatement().execute(
                f"CREATE TABLE {table.name} ({', '.join(column_defs)}, PRIMARY KEY ({primary_key}))"
            )

    def update(self, table: Table, updates_df: DataFrame) -> None:
        """Atomically update the columns in ``updates_df`` for rows with a matching primary key.

        Spark can only insert, so executors load a staging table that the database applies in a single MERGE.
        """
        if updates_df.isEmpty():
            return
        columns = {name: table.columns[name] for name in updates_df.columns}
        staging_table = replace(
            table, name=f"{table.name}_changes_{uuid.uuid4().hex[:8]}", columns=columns
        )
        self.create(updates_df.sparkSession, staging_table)
        with self._connection(updates_df.sparkSession, table) as (
            connection,
            _,
            dialect,
        ):
            assignments = {
                name: "{0} = c.{0}".format(dialect.quoteIdentifier(name))
                for name in columns
            }
            merge_condition = " AND ".join(
                f"t.{assignments.pop(name)}" for name in table.key
            )
            merge_sql = f"MERGE INTO {table.name} t USING {staging_table.name} c ON ({merge_condition})"
            try:
                self.write(staging_table, updates_df)
                connection.createStatement().execute(
                    f"{merge_sql} WHEN MATCHED THEN UPDATE SET {', '.join(assignments.values())}"
                )
            finally:
                connection.createStatement().execute(f"DROP TABLE {staging_table.name}")

    @contextmanager
    def _connection(self, spark: SparkSession, table: Table) -> Iterator[tuple]:
        """Connect through Spark's connection factory and yield ``(connection, options, dialect)``."""
        settings = spark._jvm.PythonUtils.toScalaMap(
            {"url": self.url, **self.properties, "dbtable": table.name}
        )
        options = getattr(spark._jvm, f"{_JDBC}.JdbcOptionsInWrite")(settings)
        dialect = getattr(spark._jvm, "org.apache.spark.sql.jdbc.JdbcDialects").get(
            self.url
        )
        with closing(dialect.createConnectionFactory(options).apply(-1)) as connection:
            yield connection, options, dialect

    def _load(self, spark: SparkSession, **options) -> DataFrame:
        options = {
            "url": self.url,
            "fetchsize": self.rows_per_trip,
            **self.properties,
            **options,
        }
        return spark.read.format("jdbc").options(**options).load()
