"""Read and write warehouse tables in a relational database over JDBC."""

from __future__ import annotations

import uuid
from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import dataclass, field
from typing import Any, NamedTuple

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from starloom.functions.text import fingerprint
from starloom.operators.changes import filter_new_keys
from starloom.session import materialize, is_local_mode

SETTINGS_PREFIX = "spark.starloom.jdbc."

# SQLSTATE that Derby reports after successfully dropping a database.
_DATABASE_DROPPED = "08006"

# java.sql.Connection.TRANSACTION_SERIALIZABLE
_SERIALIZABLE = 8


class Changes(NamedTuple):
    """Counts of inserted, updated and deleted rows, matched by primary key."""

    inserted: int
    updated: int
    deleted: int


@dataclass(frozen=True)
class Database:
    """A caller-configured database. ``properties`` are Spark JDBC options, such as ``user`` and ``password``.

    ``connections`` limits how many tasks access the database concurrently.
    """

    spark: SparkSession
    url: str = field(repr=False)
    properties: Mapping[str, str] = field(default_factory=dict, repr=False)
    connections: int = 8

    def _options(self, table: str) -> dict[str, str]:
        defaults = {
            "fetchsize": "10000",
            "batchsize": "10000",
            "preferTimestampNTZ": "true",
        }
        return {**defaults, **self.properties, "url": self.url, "dbtable": table}

    def read(
        self,
        table: str,
        split_by: str | None = None,
        between: tuple[int, int] | None = None,
    ) -> DataFrame:
        """Read the table, optionally range-partitioned across connections by the integer column ``split_by``.

        Partitions are balanced by row count regardless of the id distribution. The first and last are open-ended and
        the first includes nulls, so no rows are missed. ``between`` restricts ``split_by`` to an inclusive range.
        """
        reader = self.spark.read.format("jdbc").options(**self._options(table))
        if split_by is None:
            return reader.load()
        key = self._quoted(
            {name.lower(): name for name in reader.load().columns}[split_by.lower()]
        )
        range_filter = (
            f"{key} BETWEEN {between[0]:d} AND {between[1]:d}" if between else "1 = 1"
        )
        bounds = self._even_cuts(
            f"{table} WHERE {range_filter} AND {key} IS NOT NULL", key
        )
        lower_predicates = [
            range_filter,
            *(f"{range_filter} AND {key} >= {bound}" for bound in bounds),
        ]
        upper_predicates = [
            *(f"{key} < {bound} OR {key} IS NULL" for bound in bounds),
            "1 = 1",
        ]
        predicates = [
            f"{lower} AND ({upper})"
            for lower, upper in zip(lower_predicates, upper_predicates)
        ]
        return self.spark.read.jdbc(
            self.url, table, predicates=predicates, properties=self._options(table)
        )

    def create(self, table: str, schema: StructType, keys: Sequence[str]) -> None:
        """Create the table if it does not exist, with ``keys`` as its primary key."""
        jdbc_utils = self._jvm_class("JdbcUtils")
        with self._connection(table) as connection:
            if jdbc_utils.tableExists(connection, self._jvm_options(table)):
                return
        definitions = []
        for column in self.spark._jsparkSession.parseDataType(schema.json()).fields():
            dtype = jdbc_utils.getJdbcType(
                column.dataType(), self._dialect()
            ).databaseTypeDefinition()
            definitions.append(
                f"{self._quoted(column.name())} {dtype}{' NOT NULL' if column.name() in keys else ''}"
            )
        definitions.append(f"PRIMARY KEY ({', '.join(map(self._quoted, keys))})")
        self._execute(table, f"CREATE TABLE {table} ({', '.join(definitions)})")

    def append(self, table: str, df: DataFrame) -> None:
        """Append ``df`` using one serializable transaction per task, creating the table if needed.

        Raises if the write fails. The table should have a primary key, so that a task retried after committing
        fails instead of inserting duplicates.
        """
        writer = df.write.format("jdbc").options(**self._options(table))
        writer.options(
            isolationLevel="SERIALIZABLE", numPartitions=self.connections
        ).mode("append").save()

    def append_unseen(self, table: str, df: DataFrame, keys: Sequence[str]) -> int:
        """Append rows whose key is not already in the table, and return the number inserted.

        The first key column must be an integer, and only its range in ``df`` is fetched. New rows are materialized
        before the first insert, and rows with the same key share a transaction, so retrying a failed batch inserts
        exactly the missing rows.
        """
        min_key, max_key = df.agg(F.min(keys[0]), F.max(keys[0])).first()
        existing_rows = self.read(
            table, split_by=keys[0], between=(min_key or 0, max_key or 0)
        )
        new_rows = materialize(filter_new_keys(df, existing_rows, keys))
        row_count = new_rows.count()
        if row_count:
            self.append(table, new_rows.repartition(self.connections, *keys))
        return row_count

    def synchronize(self, table: str, df: DataFrame, keys: Sequence[str]) -> Changes:
        """Sync the table to match ``df``, creating it with primary key ``keys`` if needed. Comparison is null-safe.

        Removed and changed rows are deleted, then new and changed rows are inserted. Each call diffs against the
        database, so a retry completes a failed sync and a rerun after a successful one is a no-op.
        """
        self.create(table, df.schema, keys)
        row_hash = fingerprint(*df.columns)
        target_df = self.read(table, split_by=keys[0]).select(
            *keys, row_hash.alias("stored")
        )
        source_df = df.select(
            *keys, row_hash.alias("wanted"), F.struct(*df.columns).alias("row")
        )
        diff_df = materialize(
            source_df.join(target_df, list(keys), "full").where("NOT wanted <=> stored")
        )
        count_exprs = (
            "count_if(stored IS NULL)",
            "count_if(wanted != stored)",
            "count_if(wanted IS NULL)",
        )
        changes = Changes(*diff_df.selectExpr(*count_exprs).first())
        if changes.updated or changes.deleted:
            self._delete(table, diff_df.where("stored IS NOT NULL").select(*keys))
        if changes.inserted or changes.updated:
            upsert_df = diff_df.where("wanted IS NOT NULL").select("row.*")
            self.append(table, upsert_df.repartition(self.connections, *keys))
        return changes

    def _delete(self, table: str, keys: DataFrame) -> None:
        """Delete rows matching ``keys`` through a per-call staging table, since Spark cannot delete over JDBC."""
        staging = f"starloom_keys_{uuid.uuid4().hex[:12]}"
        self.create(staging, keys.schema, keys.columns)
        try:
            self.append(staging, keys)
            condition = " AND ".join(
                f"{staging}.{name} = {table}.{name}"
                for name in map(self._quoted, keys.columns)
            )
            self._execute(
                table,
                f"DELETE FROM {table} WHERE EXISTS (SELECT 1 FROM {staging} WHERE {condition})",
            )
        finally:
            self._execute(staging, f"DROP TABLE {staging}")

    def _even_cuts(self, source: str, key: str) -> list[int]:
        """Query the database for the ``key`` boundaries that split rows evenly into one partition per connection."""
        with self._connection(source) as connection:

            def fetch_scalar(query: str) -> int | None:
                result = connection.createStatement().executeQuery(query)
                return result.getLong(1) if result.next() else None

            count = fetch_scalar(f"SELECT COUNT(*) FROM {source}")
            key_query = f"SELECT {key} FROM {source} ORDER BY 1"
            offsets = {
                count * partition // self.connections
                for partition in range(1, self.connections)
            }
            bounds = {
                fetch_scalar(f"{key_query} OFFSET {offset} ROWS FETCH FIRST 1 ROW ONLY")
                for offset in offsets
            }
            return sorted(bounds - {None})

    def _execute(self, table: str, statement: str) -> None:
        with self._connection(table) as connection:
            connection.createStatement().executeUpdate(statement)

    @contextmanager
    def _connection(self, table: str) -> Iterator[Any]:
        """Open a connection for statements that transfer no bulk data. Each runs as a serializable transaction."""
        connection = (
            self._dialect().createConnectionFactory(self._jvm_options(table)).apply(-1)
        )
        try:
            connection.setTransactionIsolation(_SERIALIZABLE)
            yield connection
        finally:
            connection.close()

    def _quoted(self, name: str) -> str:
        return self._dialect().quoteIdentifier(name)

    def _dialect(self) -> Any:
        return getattr(self.spark._jvm, "org.apache.spark.sql.jdbc.JdbcDialects").get(
            self.url
        )

    def _jvm_options(self, table: str) -> Any:
        return self._jvm_class("JdbcOptionsInWrite")(
            self.spark._jvm.PythonUtils.toScalaMap(self._options(table))
        )

    def _jvm_class(self, name: str) -> Any:
        return getattr(
            self.spark._jvm, f"org.apache.spark.sql.execution.datasources.jdbc.{name}"
        )


def configured_database(spark: SparkSession) -> Database | None:
    """Return the database configured by ``spark.starloom.jdbc.url``, or ``None`` if it is unset.

    ``spark.starloom.jdbc.connections`` sets the connection limit; other settings with that prefix become JDBC options.
    """
    settings = spark.conf.getAll.items()
    options = {
        key.removeprefix(SETTINGS_PREFIX): value
        for key, value in settings
        if key.startswith(SETTINGS_PREFIX)
    }
    url = options.pop("url", None)
    connections = int(options.pop("connections", Database.connections))
    return Database(spark, url, options, connections) if url else None


@contextmanager
def embedded_database(spark: SparkSession) -> Iterator[Database]:
    """Yield a temporary in-memory Derby database in the driver JVM, for local testing.

    It does not listen on a port, so executors in other processes cannot connect to it.
    """
    if not is_local_mode(spark):
        raise RuntimeError(
            f"Executors cannot reach an embedded database; set {SETTINGS_PREFIX}url."
        )
    system = getattr(spark._jvm, "java.lang.System")
    system.setProperty(
        "derby.stream.error.method", "java.io.OutputStream.nullOutputStream"
    )
    connect = getattr(spark._jvm, "java.sql.DriverManager").getConnection
    url = f"jdbc:derby:memory:starloom_{uuid.uuid4().hex}"
    connect(f"{url};create=true").close()
    try:
        yield Database(spark, url, connections=4)
    finally:
        try:
            connect(f"{url};drop=true")
        except Py4JJavaError as error:
            if error.java_exception.getSQLState() != _DATABASE_DROPPED:
                raise
