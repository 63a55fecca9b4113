"""Read and write relational database tables over JDBC."""

from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import dataclass, field
from urllib.parse import urlparse

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit, md5, monotonically_increasing_id, struct, to_json

from fareloom.folders import create_scratch_dir
from fareloom.session import is_local

JDBC_URL_SETTING = "spark.fareloom.jdbc.url"
MAX_LOAD_ATTEMPTS = 3
ROW_KEY = "row_key"
# Rows are assigned to buckets round-robin on write, so range-partitioned reads are balanced regardless of data skew.
ROW_BUCKET, BUCKETS = "row_bucket", 1024


@dataclass(frozen=True)
class Database:
    """A JDBC URL and its connection properties.

    Executors write in parallel over at most ``connections`` connections, in batches of ``batch_size`` rows.
    """

    spark: SparkSession
    url: str
    properties: Mapping[str, str] = field(default_factory=dict, repr=False)
    batch_size: int = 100_000
    connections: int = 8

    @classmethod
    def of_session(cls, spark: SparkSession) -> "Database":
        """Return the session's configured database. In local mode, fall back to a new embedded Derby database."""
        if url := spark.conf.get(JDBC_URL_SETTING, None):
            return cls(spark, url)
        if not is_local(spark):
            raise RuntimeError(
                f"set {JDBC_URL_SETTING} to a database that all executors can reach"
            )
        db_dir = urlparse(create_scratch_dir(spark, "database")).path
        spark._jvm.System.getProperties().putIfAbsent(
            "derby.stream.error.file", f"{db_dir}/derby.log"
        )
        return cls(spark, f"jdbc:derby:{db_dir}/trips;create=true")

    def read(self, table: str) -> DataFrame:
        """Read a table written by this class, partitioned evenly across all connections."""
        reader = self.spark.read.option("fetchsize", self.batch_size)
        df = reader.jdbc(
            self.url,
            table,
            ROW_BUCKET,
            0,
            BUCKETS,
            self.connections,
            properties=dict(self.properties),
        )
        return df.drop(ROW_BUCKET)

    def replace(self, table: str, df: DataFrame) -> None:
        """Recreate the table with the schema of ``df``, then insert the rows in batches."""
        self._load(
            table, df, lambda: self._write(table, df.limit(0), "overwrite"), "1 = 1"
        )

    def create_for_stream(self, table: str, empty_df: DataFrame) -> None:
        """Create or replace an empty table for `append_batch`, with the given schema plus an indexed batch_id."""
        self._write(
            table,
            empty_df.withColumn("batch_id", lit(None).cast("bigint")),
            "overwrite",
        )
        self._execute(
            f"CREATE INDEX {table.rsplit('.')[-1]}_batch ON {table} ({self._quoted('batch_id')})"
        )

    def append_batch(self, table: str, df: DataFrame, batch_id: int) -> None:
        """Append a micro-batch idempotently. A replayed batch replaces the rows it wrote before."""
        batch_predicate = f"{self._quoted('batch_id')} = {batch_id}"
        batch_df = df.withColumn("batch_id", lit(batch_id).cast("bigint"))
        self._load(
            table,
            batch_df,
            lambda: self._execute(f"DELETE FROM {table} WHERE {batch_predicate}"),
            batch_predicate,
        )

    def create_keyed(self, table: str, empty_df: DataFrame) -> None:
        """Create or replace an empty table for `upsert`, with the given schema plus a unique row_key."""
        self._write(table, empty_df.withColumn(ROW_KEY, lit("")), "overwrite")
        self._execute(
            f"CREATE UNIQUE INDEX {table.rsplit('.')[-1]}_key ON {table} ({self._quoted(ROW_KEY)})"
        )

    def upsert(self, table: str, df: DataFrame, keys: Sequence[str]) -> None:
        """Replace rows that match ``df`` on ``keys`` (null-safe) and insert the rest.

        Executors load a staging table in parallel, then a single transaction applies it to the target table.
        """
        staging_table = f"{table}_incoming"
        row_key = self._quoted(ROW_KEY)
        key_json = to_json(
            struct(*keys),
            {"timeZone": "UTC", "timestampFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS"},
        )
        self.replace(staging_table, df.withColumn(ROW_KEY, md5(key_json)))
        self._execute(
            f"DELETE FROM {table} WHERE {row_key} IN (SELECT {row_key} FROM {staging_table})",
            f"INSERT INTO {table} SELECT * FROM {staging_table}",
        )

    def has_table(self, table: str) -> bool:
        """Return whether the table exists and is readable."""
        with self._connection() as connection:
            try:
                connection.createStatement().executeQuery(
                    f"SELECT 1 FROM {table} WHERE 1 = 0"
                ).close()
            except Py4JJavaError:
                return False
        return True

    def ensure_table(
        self, table: str, columns: Mapping[str, str], primary_key: Sequence[str]
    ) -> None:
        """Create a table with the given SQL column types and primary key if it does not exist."""
        if self.has_table(table):
            return
        column_types = {
            **columns,
            **{name: f"{columns[name]} NOT NULL" for name in primary_key},
        }
        column_defs = ", ".join(
            f"{self._quoted(name)} {sql_type}"
            for name, sql_type in column_types.items()
        )
        self._execute(
            f"CREATE TABLE {table} ({column_defs}, PRIMARY KEY ({', '.join(map(self._quoted, primary_key))}))"
        )

    def merge(self, table: str, df: DataFrame, primary_key: Sequence[str]) -> None:
        """Upsert into a table with a primary key and the same columns as ``df``. The database must support MERGE."""
        staging_table = f"{table}_incoming"
        columns = list(map(self._quoted, df.columns))
        keys = list(map(self._quoted, primary_key))
        merge_condition = " AND ".join(f"t.{name} = s.{name}" for name in keys)
        assignments = ", ".join(
            f"{name} = s.{name}" for name in columns if name not in keys
        )
        values = ", ".join(f"s.{name}" for name in columns)
        self.replace(staging_table, df)
        self._execute(
            f"MERGE INTO {table} t USING {staging_table} s ON ({merge_condition}) WHEN MATCHED THEN UPDATE SET {assignments} "
            f"WHEN NOT MATCHED THEN INSERT ({', '.join(columns)}) VALUES ({values})"
        )

    def read_split(self, table: str, column: str) -> DataFrame:
        """Read any table in parallel, partitioned by a non-null integer column modulo the number of connections."""
        predicates = [
            f"ABS(MOD({self._quoted(column)}, {self.connections})) = {i}"
            for i in range(self.connections)
        ]
        reader = self.spark.read.option("fetchsize", self.batch_size)
        return reader.jdbc(
            self.url, table, predicates=predicates, properties=dict(self.properties)
        )

    def _load(
        self,
        table: str,
        df: DataFrame,
        clear_target: Callable[[], None],
        predicate: str,
    ) -> None:
        """Clear the target rows and write ``df``, retrying if the row count does not match.

        Tasks commit independently, so a task that is lost just after its commit is rerun and writes duplicates.
        """
        df.persist()
        try:
            expected_count = df.count()
            for _ in range(MAX_LOAD_ATTEMPTS):
                clear_target()
                self._write(table, df, "append")
                if (
                    self._first_row(
                        f"SELECT count(*) AS stored FROM {table} WHERE {predicate}"
                    )[0]
                    == expected_count
                ):
                    return
            raise RuntimeError(
                f"{table} does not hold the {expected_count} rows that were written to it"
            )
        finally:
            df.unpersist()

    def _write(self, table: str, df: DataFrame, mode: str) -> None:
        bucketed_df = df.withColumn(
            ROW_BUCKET, (monotonically_increasing_id() % BUCKETS).cast("int")
        )
        writer = bucketed_df.write.options(
            batchsize=self.batch_size, numPartitions=self.connections
        )
        if ROW_KEY in df.columns:
            writer = writer.option("createTableColumnTypes", f"{ROW_KEY} VARCHAR(32)")
        writer.jdbc(self.url, table, mode, dict(self.properties))

    def _first_row(self, query: str):
        return (
            self.spark.read.format("jdbc")
            .options(url=self.url, query=query, **self.properties)
            .load()
            .first()
        )

    @contextmanager
    def _connection(self) -> Iterator:
        properties = self.spark._jvm.java.util.Properties()
        for name, value in self.properties.items():
            properties.setProperty(name, value)
        connection = self.spark._jvm.java.sql.DriverManager.getConnection(
            self.url, properties
        )
        try:
            yield connection
        finally:
            connection.close()

    def _execute(self, *statements: str) -> None:
        """Execute the statements in a single transaction."""
        with self._connection() as connection:
            connection.setAutoCommit(False)
            try:
                for statement in statements:
                    connection.createStatement().executeUpdate(statement)
                connection.commit()
            except BaseException:
                connection.rollback()
                raise

    def _quoted(self, column: str) -> str:
        dialects = getattr(self.spark._jvm, "org.apache.spark.sql.jdbc.JdbcDialects")
        return dialects.get(self.url).quoteIdentifier(column)
