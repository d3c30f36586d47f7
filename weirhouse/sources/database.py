"""Parallel JDBC reads and writes for relational database tables."""

from __future__ import annotations

import uuid
from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, DataFrameReader, SparkSession

from weirhouse.session import is_local

# Session setting: the default JDBC URL for jobs that are not passed a database.
URL_SETTING = "spark.weirhouse.jdbc.url"
MAX_RELOAD_ATTEMPTS = 3


@dataclass(frozen=True)
class Database:
    """JDBC connection settings. ``options`` are Spark JDBC options, such as ``user``."""

    url: str = field(repr=False)
    options: Mapping[str, str] = field(default_factory=dict, repr=False)
    connections: int = 8
    batch_rows: int = 5_000

    @classmethod
    def of_session(cls, spark: SparkSession) -> Database:
        """Return the database configured for the session.

        In local mode, fall back to a new in-memory database using the Derby library bundled with
        Spark. It is embedded in the driver process and opens no port.
        """
        if url := spark.conf.get(URL_SETTING, None):
            return cls(url)
        if not is_local(spark):
            raise RuntimeError(
                f"set {URL_SETTING} to a database that every executor can reach"
            )
        null_stream_method = "java.io.OutputStream.nullOutputStream"
        spark._jvm.System.setProperty("derby.stream.error.method", null_stream_method)
        return cls(f"jdbc:derby:memory:weirhouse{uuid.uuid4().hex};create=true")

    def query(self, spark: SparkSession, sql: str) -> DataFrame:
        """Run a query over a single connection. Intended for small result sets."""
        return self._reader(spark).option("query", sql).load()

    def read(self, spark: SparkSession, table: str, partition_column: str) -> DataFrame:
        """Read a table in parallel, range-partitioned on an integer column.

        Predicate pushdown is disabled because databases may ignore case or trailing spaces in strings.
        """
        dialect = getattr(spark._jvm, "org.apache.spark.sql.jdbc.JdbcDialects").get(
            self.url
        )
        quoted_column = dialect.quoteIdentifier(partition_column)
        bounds_query = f"SELECT min({quoted_column}) AS low, max({quoted_column}) AS high FROM {table}"
        lower_bound, upper_bound = self.query(spark, bounds_query).collect()[0]
        return self._reader(spark).load(
            dbtable=table,
            pushDownPredicate=False,
            partitionColumn=partition_column,
            lowerBound=int(lower_bound or 0),
            upperBound=int(upper_bound or 0) + self.connections,
            numPartitions=self.connections,
        )

    def refill(self, table: str, df: DataFrame) -> None:
        """Truncate or create a table, then insert the DataFrame in batches.

        ``df`` must not be derived from the target table. A task that commits just before its executor
        is lost inserts duplicates, so the row count is verified and the load is retried on a mismatch.
        """
        spark = df.sparkSession
        expected_count = df.count()
        num_partitions = min(self.connections, 1 + expected_count // self.batch_rows)
        writer = df.repartition(num_partitions).write.format("jdbc")
        writer = writer.options(
            url=self.url, dbtable=table, batchsize=self.batch_rows, **self.options
        )
        for _ in range(MAX_RELOAD_ATTEMPTS):
            writer.save(mode="overwrite", truncate=True)
            actual_count = self.query(
                spark, f"SELECT count(*) AS row_total FROM {table}"
            ).collect()[0][0]
            if actual_count == expected_count:
                return
        raise RuntimeError(
            f"{table} holds {actual_count} rows after a refill with {expected_count}"
        )

    def _reader(self, spark: SparkSession) -> DataFrameReader:
        options = {"url": self.url, "fetchsize": self.batch_rows, **self.options}
        return spark.read.format("jdbc").options(preferTimestampNTZ=True, **options)
