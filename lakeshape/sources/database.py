"""JDBC access to relational databases: partitioned reads, query pushdown and full table overwrites.

Databases are configured by name in the Spark session, which keeps URLs and credentials out of the code:
``spark.lakeshape.database.NAME.url``, and optionally ``.user``, ``.password``, ``.driver`` (the JDBC class)
and ``.maxConnections``.
"""

from __future__ import annotations

import datetime
import math
import uuid
from collections.abc import Iterator, Mapping, Sequence
from contextlib import closing, contextmanager
from dataclasses import dataclass
from decimal import Decimal
from itertools import pairwise

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import IntegralType

from lakeshape.session import SETTINGS_PREFIX, get_setting
from lakeshape.sources.tables import TableSource
from lakeshape.storage import materialize

ROWS_PER_RANGE = 300_000
MIN_READ_PARTITIONS = 4
ROWS_PER_INSERT = 100_000
LOAD_ATTEMPTS = 3

# Limit per scan or load. A cluster has far more cores than a database has available connections.
MAX_CONNECTIONS = 64

# Pads the predicate list when a table has too few rows to reach the minimum partition count.
_NO_ROWS_PREDICATE = "1 = 0"


@dataclass(frozen=True)
class SqlDialect:
    """Database-specific SQL syntax used by this module."""

    quote: str = '"'
    text_prefix: str = ""
    backslash: str = "\\"
    count: str = "COUNT(*)"
    numbered_keys: str = (
        "SELECT {keys}, ROW_NUMBER() OVER (ORDER BY {keys}) - 1 AS place FROM {rows}"
    )
    create_as: str = "CREATE TABLE {table} AS {query}"
    fill_created: str | None = None
    rename: str = "ALTER TABLE {table} RENAME TO {name}"

    def name(self, identifier: str) -> str:
        """Quote a table or column identifier."""
        return self.quote + identifier.replace(self.quote, self.quote * 2) + self.quote

    def literal(self, value: object) -> str:
        """Format a key value as a SQL literal."""
        if isinstance(value, int | Decimal):
            return str(value)
        if isinstance(value, datetime.date):
            return f"'{value}'"
        if isinstance(value, str):
            return (
                self.text_prefix
                + "'"
                + value.replace("\\", self.backslash).replace("'", "''")
                + "'"
            )
        raise TypeError(f"A {type(value).__name__} can't bound a key range")


# Keyed by the JDBC URL's subprotocol. Other databases default to standard SQL.
_SQL_DIALECTS = {
    "derby": SqlDialect(
        numbered_keys=(
            "SELECT {keys}, ROW_NUMBER() OVER () - 1 AS place FROM (SELECT {keys} FROM {rows} ORDER BY {keys}) k"
        ),
        create_as="CREATE TABLE {table} AS {query} WITH NO DATA",
        fill_created="INSERT INTO {table} {query}",
        rename="RENAME TABLE {table} TO {name}",
    ),
    "sqlserver": SqlDialect(
        text_prefix="N",
        count="COUNT_BIG(*)",
        create_as="SELECT * INTO {table} FROM ({query}) q",
        rename="EXEC sp_rename {table}, {name}",
    ),
    "mysql": SqlDialect(quote="`", backslash="\\\\"),
    "mariadb": SqlDialect(quote="`", backslash="\\\\"),
}


class Database(TableSource):
    """Table source backed by the default schema of a JDBC connection."""

    def __init__(
        self,
        spark: SparkSession,
        url: str,
        properties: Mapping[str, str] | None = None,
        rows_per_insert: int = ROWS_PER_INSERT,
        max_connections: int = MAX_CONNECTIONS,
    ) -> None:
        super().__init__(spark)
        self._url = url
        self._properties = dict(properties or {})
        self._rows_per_insert = rows_per_insert
        self._max_connections = max_connections
        self.syntax = _SQL_DIALECTS.get(url.split(":")[1], SqlDialect())

    @classmethod
    def configured(
        cls, spark: SparkSession, name: str, rows_per_insert: int = ROWS_PER_INSERT
    ) -> Database:
        """Create an instance from the session configuration for database ``name``."""
        url = get_setting(spark, f"database.{name}.url")
        if not url:
            raise ValueError(
                f"Set {SETTINGS_PREFIX}database.{name}.url to the database's JDBC URL."
            )
        props = {
            key: get_setting(spark, f"database.{name}.{key}")
            for key in ("user", "password", "driver")
        }
        max_connections = int(
            get_setting(spark, f"database.{name}.maxConnections") or MAX_CONNECTIONS
        )
        return cls(
            spark,
            url,
            {key: value for key, value in props.items() if value},
            rows_per_insert,
            max_connections,
        )

    def table_names(self) -> list[str]:
        with self._connection() as connection:
            result_set = connection.getMetaData().getTables(
                connection.getCatalog(), connection.getSchema(), "%", None
            )
            return sorted(
                name
                for name, table_type in _iter_result_rows(
                    result_set, "TABLE_NAME", "TABLE_TYPE"
                )
                if table_type == "TABLE"
            )

    def primary_key(self, table: str) -> list[str]:
        """Return the table's primary key columns, or an empty list if it has no primary key."""
        with self._connection() as connection:
            result_set = connection.getMetaData().getPrimaryKeys(
                connection.getCatalog(), connection.getSchema(), table
            )
            columns_by_seq = {
                int(seq): name
                for seq, name in _iter_result_rows(result_set, "KEY_SEQ", "COLUMN_NAME")
            }
        return [columns_by_seq[seq] for seq in sorted(columns_by_seq)]

    def _open(self, name: str, keys: Sequence[str]) -> DataFrame:
        return self.scan(
            name, keys or self.primary_key(name) or self._integer_columns(name)[:1]
        )

    def _integer_columns(self, table: str) -> list[str]:
        schema = self._read(self.syntax.name(table)).schema
        return [
            field.name for field in schema if isinstance(field.dataType, IntegralType)
        ]

    def scan(
        self, table: str, keys: Sequence[str] = (), rows_per_range: int = ROWS_PER_RANGE
    ) -> DataFrame:
        """Read a table in parallel with one query per range of ``keys``, or with a single query if there are no keys.

        Filters and projections on the result are pushed down to the database.
        """
        predicates = self.key_ranges(table, keys, rows_per_range) if keys else None
        return self._read(self.syntax.name(table), predicates).coalesce(
            self._max_connections
        )

    def key_ranges(
        self, table: str, keys: Sequence[str], rows_per_range: int = ROWS_PER_RANGE
    ) -> list[str]:
        """Return SQL predicates that partition the table into ranges of at most about ``rows_per_range`` rows.

        Each row matches exactly one predicate. The database picks every n-th key in its own sort order as a
        boundary, so gaps, skew and collation don't matter, and composite and string keys are supported. Rows
        with a null in the key are split by each key column and then each integer column in which they are
        non-null, until the remainder fits in one range. Rows with equal split values stay in the same range.
        """
        fallback_keys = [(column,) for column in (*keys, *self._integer_columns(table))]
        predicates, remainder_filters = [], []
        for key in dict.fromkeys([tuple(keys), *fallback_keys]):
            columns = [self.syntax.name(column) for column in key]
            not_null = " AND ".join(f"{column} IS NOT NULL" for column in columns)
            predicates += self._cut(
                table,
                " AND ".join([*remainder_filters, not_null]),
                columns,
                rows_per_range,
            )
            remainder_filters.append(f"NOT ({not_null})")
            if (
                self._count(
                    f"{self.syntax.name(table)} WHERE {' AND '.join(remainder_filters)}"
                )
                <= rows_per_range
            ):
                break
        predicates = [" AND ".join(remainder_filters), *predicates]
        return predicates + [_NO_ROWS_PREDICATE] * (
            MIN_READ_PARTITIONS - len(predicates)
        )

    def _cut(
        self, table: str, condition: str, columns: Sequence[str], rows_per_range: int
    ) -> Iterator[str]:
        """Yield range predicates on ``columns`` for rows matching ``condition``, which must exclude null keys."""
        relation = f"{self.syntax.name(table)} WHERE {condition}"
        column_list = ", ".join(columns)
        row_count = self._count(relation)
        stride = max(
            1,
            math.ceil(
                row_count
                / max(MIN_READ_PARTITIONS, math.ceil(row_count / rows_per_range))
            ),
        )
        numbered_sql = self.syntax.numbered_keys.format(keys=column_list, rows=relation)
        is_boundary = f"place > 0 AND place = {stride} * FLOOR(place / {stride})"
        boundaries = self.query(
            f"SELECT place, {column_list} FROM ({numbered_sql}) n WHERE {is_boundary}"
        ).collect()
        for lower, upper in pairwise(
            [None, *(boundary[1:] for boundary in sorted(boundaries)), None]
        ):
            lower_filter = [self._compare(columns, lower, ">", ">=")] if lower else []
            upper_filter = [self._compare(columns, upper, "<", "<")] if upper else []
            yield " AND ".join([condition, *lower_filter, *upper_filter])

    def _compare(
        self,
        columns: Sequence[str],
        values: Sequence[object],
        strict_op: str,
        final_op: str,
    ) -> str:
        column = columns[0]
        value = self.syntax.literal(values[0])
        if len(columns) == 1:
            return f"{column} {final_op} {value}"
        tail_predicate = self._compare(columns[1:], values[1:], strict_op, final_op)
        # The leading condition is implied by the key comparison, but stating it enables an index seek.
        return f"({column} {strict_op}= {value} AND ({column} {strict_op} {value} OR {tail_predicate}))"

    def query(self, sql: str) -> DataFrame:
        """Read a query's result over a single connection. Use ``fetch`` for large results."""
        return self._read(f"({sql}) q")

    def fetch(self, sql: str, keys: Sequence[str]) -> DataFrame:
        """Run a query once in the database and read its result in parallel, partitioned by ``keys``.

        The result is materialized outside the database, so the query's inputs can be dropped afterwards.
        """
        with self.auxiliary_table(sql, keys) as result_table:
            return materialize(self.scan(result_table, keys))

    @contextmanager
    def auxiliary_table(self, sql: str, keys: Sequence[str]) -> Iterator[str]:
        """Store a query's result in a new table, indexed on ``keys`` if given, and drop the table on exit."""
        name = f"aux_{uuid.uuid4().hex[:16]}"
        table = self.syntax.name(name)
        self.execute(self.syntax.create_as.format(table=table, query=sql))
        try:
            if self.syntax.fill_created:
                self.execute(self.syntax.fill_created.format(table=table, query=sql))
            if keys:
                self.create_index(name, keys)
            yield name
        finally:
            self.execute(f"DROP TABLE {table}")

    def create_index(self, table: str, keys: Sequence[str]) -> None:
        """Create an index on ``keys`` so that range reads avoid a full table scan."""
        quote = self.syntax.name
        self.execute(
            f"CREATE INDEX {quote(table + '_key')} ON {quote(table)} ({', '.join(map(quote, keys))})"
        )

    def execute(self, sql: str) -> None:
        """Run a statement that returns no rows, such as DDL or a stored procedure call."""
        with self._connection() as connection, closing(
            connection.createStatement()
        ) as statement:
            statement.execute(sql)

    def replace_table(
        self, name: str, df: DataFrame, column_types: str | None = None
    ) -> None:
        """Overwrite a table with ``df``, creating the table if it does not exist.

        Rows are loaded into a staging table, which replaces the target only once the load is complete. Each task
        inserts its rows in one transaction. If its executor is lost just after the commit, the retry inserts
        duplicates, so the staging table is reloaded if its row count does not match.
        ``column_types`` overrides the database types of some columns, as in ``"code varchar(10)"``.
        """
        staging_table = f"load_{uuid.uuid4().hex[:16]}"
        expected_count = df.count()
        writer = df.write.options(
            batchsize=self._rows_per_insert, numPartitions=self._max_connections
        )
        if column_types:
            writer = writer.option("createTableColumnTypes", column_types)

        def load_and_verify() -> bool:
            writer.jdbc(
                self._url,
                self.syntax.name(staging_table),
                mode="overwrite",
                properties=self._properties,
            )
            return self._count(self.syntax.name(staging_table)) == expected_count

        try:
            if not any(load_and_verify() for _ in range(LOAD_ATTEMPTS)):
                raise RuntimeError(
                    f"Table {name} did not hold {expected_count} rows after {LOAD_ATTEMPTS} loads"
                )
        except Exception:
            if staging_table in self.table_names():
                self.execute(f"DROP TABLE {self.syntax.name(staging_table)}")
            raise
        self._swap_in(staging_table, name)

    def _swap_in(self, staging_table: str, name: str) -> None:
        """Replace the target with the staging table, atomically if the database supports transactional DDL."""
        table = self.syntax.name(name)
        exists = name in self.table_names()
        self._opened.pop(name, None)
        with self._connection() as connection, closing(
            connection.createStatement()
        ) as statement:
            connection.setAutoCommit(False)
            try:
                if exists:
                    statement.execute(f"DROP TABLE {table}")
                statement.execute(
                    self.syntax.rename.format(
                        table=self.syntax.name(staging_table), name=table
                    )
                )
                connection.commit()
            except Exception:
                connection.rollback()
                raise

    def _count(self, relation: str) -> int:
        return int(
            self.query(f"SELECT {self.syntax.count} AS n FROM {relation}").first()[0]
        )

    def _read(self, relation: str, predicates: list[str] | None = None) -> DataFrame:
        reader = self.spark.read.options(preferTimestampNTZ=True, fetchsize=10_000)
        return reader.jdbc(
            self._url, relation, predicates=predicates, properties=self._properties
        )

    def _connection(self):
        java = self.spark._jvm.java
        if driver_class := self._properties.get("driver"):
            self.spark._jvm.org.apache.spark.sql.execution.datasources.jdbc.DriverRegistry.register(
                driver_class
            )
        properties = java.util.Properties()
        for key, value in self._properties.items():
            properties.setProperty(key, value)
        return closing(java.sql.DriverManager.getConnection(self._url, properties))


def _iter_result_rows(result_set, *columns: str) -> Iterator[list[str]]:
    while result_set.next():
        yield [result_set.getString(column) for column in columns]
