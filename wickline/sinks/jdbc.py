"""JDBC serving table for databases such as PostgreSQL. The driver must be on Spark's classpath."""

from __future__ import annotations

import re
import uuid
from collections.abc import Iterable, Iterator, Mapping, Sequence
from contextlib import closing, contextmanager
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.types import StructType

from wickline import schemas
from wickline.functions.times import in_range
from wickline.operators.changes import FIRST_WRITE_COLUMN, WITHDRAWN, is_withdrawn
from wickline.sinks.tables import Batch

_SQL_TYPES = {
    schemas.STRING: "VARCHAR(1000)",
    schemas.DOUBLE: "DOUBLE PRECISION",
    schemas.LONG: "BIGINT",
    schemas.TIMESTAMP: "TIMESTAMP",
    schemas.BOOLEAN: "BOOLEAN",
}
_POSTGRES_TYPES = {
    **_SQL_TYPES,
    schemas.STRING: "TEXT",
    schemas.TIMESTAMP: "TIMESTAMPTZ",
}
_TIME_COLUMN = "window_start"
_BATCH_LOG_SCHEMA = schemas.struct_of(writer=schemas.STRING, batch_number=schemas.LONG)


class JdbcTable:
    """A keyed table that is created if missing and updated in one transaction per batch.

    Executors load a per-batch staging table in parallel, using at most ``connections``
    connections. Standard SQL then merges the rows into the target table and records the batch in
    ``NAME_batches``.
    """

    def __init__(
        self,
        spark: SparkSession,
        url: str,
        name: str,
        schema: StructType,
        keys: Sequence[str],
        properties: Mapping[str, str] | None = None,
        connections: int = 8,
        rows_per_insert: int = 500,
    ) -> None:
        if not re.fullmatch(r"[a-z][a-z0-9_]*", name):
            raise ValueError(f"not a plain table name: {name!r}")
        self.spark, self.url, self.name = spark, url, name
        self.schema, self.keys = schema, list(keys)
        self._ledger = f"{name}_batches"
        self._properties = dict(properties or {})
        self._loading = {
            "numPartitions": str(connections),
            "batchsize": str(rows_per_insert),
        }
        if "driver" in self._properties:
            # Java's DriverManager doesn't discover drivers added with --jars on its own.
            registry = (
                spark._jvm.org.apache.spark.sql.execution.datasources.jdbc.DriverRegistry
            )
            registry.register(self._properties["driver"])
        self._create(name, schema, self.keys)
        self._create(self._ledger, _BATCH_LOG_SCHEMA, ["writer"])

    def read(
        self, start: datetime | None = None, end: datetime | None = None
    ) -> DataFrame:
        """Read rows between ``start`` and ``end``, partitioned by time across connections."""
        bounds_query = (
            f'SELECT MIN("{_TIME_COLUMN}"), MAX("{_TIME_COLUMN}") FROM {self.name}'
        )
        with self._transaction() as connection:
            result_set = _prepare_statement(connection, bounds_query).executeQuery()
            result_set.next()
            bounds = {
                "lowerBound": result_set.getString(1),
                "upperBound": result_set.getString(2),
            }
        has_rows = any(bounds.values())
        options = (
            {"partitionColumn": _TIME_COLUMN, **bounds, **self._loading}
            if has_rows
            else {}
        )
        df = self.spark.read.jdbc(
            self.url, self.name, properties={**self._properties, **options}
        )
        return df.filter(in_range(_TIME_COLUMN, start, end))

    def read_newest(
        self, limit: int, where: Column, start: datetime | None = None
    ) -> DataFrame:
        """Read all rows matching ``where``, relying on predicate pushdown and database indexes."""
        return self.read(start).filter(where)

    def read_near(self, hours: Sequence[datetime]) -> DataFrame:
        """Read rows from the earliest of ``hours`` onward; the filter is pushed down."""
        return self.read(min(hours))

    def last_batch(self, writer: str) -> int | None:
        query = f'SELECT "batch_number" FROM {self._ledger} WHERE "writer" = ?'
        with self._transaction() as connection:
            result_set = _prepare_statement(connection, query, writer).executeQuery()
            return result_set.getLong(1) if result_set.next() else None

    def upsert(
        self,
        changes: DataFrame,
        batch: Batch | None = None,
        hours: Sequence[datetime] = (),
    ) -> None:
        """Upsert ``changes`` (one row per key), preserving the first write time of updated rows."""
        last_batch_id = self.last_batch(batch.writer) if batch else None
        if last_batch_id is not None and last_batch_id >= batch.number:
            return
        staging = f"{self.name}_staging_{uuid.uuid4().hex[:12]}"
        source_df = changes.select(
            *self.schema.names, is_withdrawn(changes).alias(WITHDRAWN)
        )
        self._create(staging, source_df.schema)
        try:
            source_df.write.jdbc(
                self.url, staging, "append", {**self._properties, **self._loading}
            )
            self._execute([*self._merging(staging), *self._recording(batch)])
        finally:
            self._execute([(f"DROP TABLE {staging}",)])

    def _merging(self, staging: str) -> Iterator[tuple]:
        key_condition = " AND ".join(
            f'{staging}."{key}" = {self.name}."{key}"' for key in self.keys
        )
        columns = _quote_identifiers(self.schema.names)
        if FIRST_WRITE_COLUMN in self.schema.names:
            first_write = f'"{FIRST_WRITE_COLUMN}"'
            subquery = f"SELECT {first_write} FROM {self.name} WHERE {key_condition}"
            yield (
                f"UPDATE {staging} SET {first_write} = ({subquery}) WHERE EXISTS ({subquery})",
            )
        yield (
            f"DELETE FROM {self.name} WHERE EXISTS (SELECT 1 FROM {staging} WHERE {key_condition})",
        )
        # Deduplicate, since a retried task may have staged its rows twice.
        yield (
            f"INSERT INTO {self.name} ({columns}) "
            f'SELECT DISTINCT {columns} FROM {staging} WHERE NOT "{WITHDRAWN}"',
        )

    def _recording(self, batch: Batch | None) -> Iterator[tuple]:
        if batch is not None:
            yield f'DELETE FROM {self._ledger} WHERE "writer" = ?', batch.writer
            yield f"INSERT INTO {self._ledger} VALUES (?, ?)", batch.writer, batch.number

    def _create(self, table: str, schema: StructType, keys: Sequence[str] = ()) -> None:
        """Create ``table`` if it doesn't exist.

        Only staging tables have no keys. They allow nulls, which withdrawn rows may contain.
        """
        sql_types = (
            _POSTGRES_TYPES if self.url.startswith("jdbc:postgresql:") else _SQL_TYPES
        )
        clauses = [f'"{column.name}" {sql_types[column.dataType]}' for column in schema]
        if keys:
            clauses = [
                *(f"{clause} NOT NULL" for clause in clauses),
                f"PRIMARY KEY ({_quote_identifiers(keys)})",
            ]
        with self._transaction() as connection:
            metadata = connection.getMetaData()
            identifier = (
                table.upper() if metadata.storesUpperCaseIdentifiers() else table
            )
            if not metadata.getTables(
                None, connection.getSchema(), identifier, None
            ).next():
                _prepare_statement(
                    connection, f"CREATE TABLE {table} ({', '.join(clauses)})"
                ).execute()

    def _execute(self, statements: Iterable[tuple]) -> None:
        """Execute ``(sql, *parameters)`` tuples in a single transaction."""
        with self._transaction() as connection:
            for statement in statements:
                _prepare_statement(connection, *statement).execute()

    @contextmanager
    def _transaction(self):
        java = self.spark._jvm.java
        properties = java.util.Properties()
        properties.putAll(self._properties)
        with closing(
            java.sql.DriverManager.getConnection(self.url, properties)
        ) as connection:
            connection.setAutoCommit(False)
            try:
                yield connection
            except BaseException:
                connection.rollback()
                raise
            connection.commit()


def _prepare_statement(connection, sql: str, *parameters: object):
    statement = connection.prepareStatement(sql)
    for index, value in enumerate(parameters, start=1):
        statement.setObject(index, value)
    return statement


def _quote_identifiers(names: Sequence[str]) -> str:
    return ", ".join(f'"{name}"' for name in names)
