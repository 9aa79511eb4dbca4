"""JDBC load target for an external SQL database.

Spark looks up which of a batch's keys already exist and writes the new rows to a staging table in
parallel. A single statement then inserts them into the target table, so task retries cannot create
duplicates and each table is updated atomically.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator, Mapping
from contextlib import closing, contextmanager, suppress
from itertools import pairwise

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillmart.operators.frames import union_all
from tillmart.operators.joins import skew_join
from tillmart.schema import TABLES, TEXT_WIDTHS, Table, Tables
from tillmart.sources.storage import materialize
from tillmart.warehouse.dialect import TIME_COLUMN, Dialect, in_transit, quoted_names
from tillmart.warehouse.layout import ACCESS_KEYS
from tillmart.warehouse.target import LoadTarget

INSERT_BATCH_ROWS = 5000

# Spark config prefix for the JDBC URL and any connection properties.
_SETTINGS_PREFIX = "spark.tillmart.jdbc."
DATABASE_URL_SETTING = f"{_SETTINGS_PREFIX}url"

# Disable embedded Derby's log file and raise its page cache size from the default of 1,000 pages.
_EMBEDDED_PROPERTIES = {
    "derby.stream.error.method": "java.io.OutputStream.nullOutputStream",
    "derby.storage.pageCacheSize": "20000",
}


def _iter_column_values(result_set, column: str | int) -> Iterator[str]:
    with closing(result_set):
        while result_set.next():
            yield result_set.getString(column)


class Database(LoadTarget):
    """Connect to ``url`` and create any missing tables, foreign keys and indexes.

    ``properties`` (e.g. user and password) apply to every connection. ``connections`` limits write
    parallelism, and ``rows_per_read`` sets the rows per read partition. A large initial load is much
    faster with ``link_later``, which defers foreign keys and indexes; call ``link`` after the load.
    """

    def __init__(
        self,
        spark: SparkSession,
        url: str,
        root: str,
        *,
        properties: Mapping[str, str] | None = None,
        quantity_type: str = "int",
        connections: int = 8,
        rows_per_read: int = 2_000_000,
        link_later: bool = False,
    ):
        super().__init__(spark, root, quantity_type)
        self.url = url
        self.properties = dict(properties or {})
        self.dialect = Dialect.of(url)
        self.connections = connections
        self.rows_per_read = rows_per_read
        for table_name in TABLES:
            self._create_if_missing(self.definition(table_name))
        if not link_later:
            self.link()

    @classmethod
    def from_settings(cls, spark: SparkSession, root: str, **options) -> Database:
        """Connect using the URL and properties in the Spark config, such as ``spark.tillmart.jdbc.user``."""
        url = spark.conf.get(DATABASE_URL_SETTING)
        config_keys = (
            key for key in spark.conf.getAll if key.startswith(_SETTINGS_PREFIX)
        )
        properties = {
            key.removeprefix(_SETTINGS_PREFIX): spark.conf.get(key)
            for key in config_keys
        }
        del properties["url"]
        return cls(spark, url, root, properties=properties, **options)

    @classmethod
    @contextmanager
    def embedded(cls, spark: SparkSession, root: str, **options) -> Iterator[Database]:
        """Yield a temporary in-memory Derby database for testing loads. Requires a local Spark session."""
        if spark.sparkContext.master.split("[")[0] != "local":
            raise RuntimeError(
                f"Set {DATABASE_URL_SETTING} to a database that all executors can reach"
            )
        for name, value in _EMBEDDED_PROPERTIES.items():
            spark._jvm.System.setProperty(name, value)
        url = f"jdbc:derby:memory:mart_{uuid.uuid4().hex}"
        try:
            yield cls(spark, f"{url};create=true", root, **options)
        finally:
            # Derby raises an exception even when the drop succeeds.
            with suppress(Py4JJavaError):
                spark._jvm.java.sql.DriverManager.getConnection(f"{url};drop=true")

    def link(self) -> None:
        """Create any missing indexes and foreign keys."""
        for table_name, column in ACCESS_KEYS.items():
            if f"{table_name}_by_{column}" not in self._catalog(
                "getIndexInfo", table_name, "INDEX_NAME", False, True
            ):
                self.execute(
                    f'CREATE INDEX "{table_name}_by_{column}" ON "{table_name}" ("{column}")'
                )
        for table_name, table in TABLES.items():
            for fk in table.foreign_keys:
                if fk.column not in self._catalog(
                    "getImportedKeys", table_name, "FKCOLUMN_NAME"
                ):
                    self.execute(
                        f'ALTER TABLE "{table_name}" ADD FOREIGN KEY ("{fk.column}") REFERENCES "{fk.parent}"'
                    )

    def execute(self, sql: str) -> None:
        with self._connect() as connection, closing(
            connection.createStatement()
        ) as statement:
            statement.execute(sql)

    def read(self, table_name: str) -> DataFrame:
        """Read a table with one partition per primary key range."""
        return self._fetch(table_name, f'"{table_name}"', self._key_ranges(table_name))

    def read_near(self, table_name: str, lookup_keys: DataFrame) -> DataFrame:
        """Read only the rows matching ``lookup_keys``, using the database's index and its own equality semantics."""
        table = self.definition(table_name)
        key = TABLES[table_name].key[0]
        keys_df = (
            lookup_keys.select(key)
            .filter(F.length(key) <= TEXT_WIDTHS.get(key, 20))
            .distinct()
        )
        with self._staged(
            keys_df.withColumn("part", F.pmod(F.hash(key), F.lit(self.connections)))
        ) as staging_table:
            keys_sql = f'SELECT CAST("{key}" AS {self.dialect.column_type(table, key)}) AS "wanted", "part" FROM {staging_table}'
            predicates = [
                f'"part" = {partition_id}' for partition_id in range(self.connections)
            ]
            matched_df = self._fetch(
                table_name,
                f'({keys_sql}) sent JOIN "{table_name}" ON "{key}" = "wanted"',
                predicates,
                "part",
            )
            return materialize(matched_df.distinct(), "stored-rows")

    def row_count(self, table_name: str) -> int:
        return int(self._ask(f'SELECT SUM(CAST(1 AS BIGINT)) FROM "{table_name}"') or 0)

    def latest_order_time(self) -> str | None:
        timestamp = self._ask(
            f'SELECT CAST(MAX("{TIME_COLUMN}") AS VARCHAR(32)) FROM "orders"'
        )
        return timestamp and timestamp.removesuffix(".0")

    def snapshot(self) -> Tables:
        # Loads write parent tables first, so copy child tables first to avoid orphaned rows.
        snapshots = {
            table_name: materialize(self.read(table_name), "snapshot")
            for table_name in reversed(TABLES)
        }
        return {table_name: snapshots[table_name] for table_name in TABLES}

    def append(self, table_name: str, df: DataFrame) -> None:
        table = self.definition(table_name)
        if TIME_COLUMN in table.columns:
            df = df.withColumn(TIME_COLUMN, F.col(TIME_COLUMN).cast("string"))
        select_list = ", ".join(
            f'CAST({in_transit(column)} AS {self.dialect.column_type(table, column)}) AS "{column}"'
            for column in table.columns
        )
        key_condition = " AND ".join(
            f'stored."{column}" = sent."{column}"' for column in table.key
        )
        with self._staged(df) as staging_table:
            self.execute(
                f'INSERT INTO "{table_name}" ({quoted_names(table.columns)}) '
                f"SELECT * FROM (SELECT DISTINCT {select_list} FROM {staging_table}) sent "
                f'WHERE NOT EXISTS (SELECT 1 FROM "{table_name}" stored WHERE {key_condition})'
            )

    def apply_own_rules(self, table_name: str, outcomes_df: DataFrame) -> DataFrame:
        """Reject new keys that collide with an existing or smaller new key under the database's collation.

        Order items need no such check, because both of their key columns match a parent key exactly.
        """
        if table_name not in ("products", "orders"):
            return outcomes_df
        (key,) = TABLES[table_name].key
        outcomes_df = materialize(
            outcomes_df.withColumn("folded", self.dialect.fold(F.col(key))), "verdicts"
        )
        key_variants_df = union_all(
            [
                self.read_near(table_name, outcomes_df).select(
                    key, F.lit(False).alias("is_new")
                ),
                outcomes_df.filter("outcome = 'inserted'").select(
                    key, F.lit(True).alias("is_new")
                ),
            ]
        )
        canonical_keys_df = key_variants_df.groupBy(
            self.dialect.fold(F.col(key)).alias("folded")
        ).agg(F.min_by(key, F.struct("is_new", key)).alias("kept"))
        is_collision = (F.col("outcome") == "inserted") & (F.col(key) != F.col("kept"))
        updated_columns = {
            "outcome": F.when(is_collision, "unfit").otherwise(F.col("outcome")),
            "reason": F.when(is_collision, "key_collision").otherwise(F.col("reason")),
        }
        return (
            skew_join(outcomes_df, canonical_keys_df, "folded", "left")
            .withColumns(updated_columns)
            .drop("folded", "kept")
        )

    @contextmanager
    def _staged(self, df: DataFrame) -> Iterator[str]:
        """Write ``df`` to a temporary staging table and yield its quoted name. Task retries may add duplicates."""
        staging_table = f'"staging_{uuid.uuid4().hex}"'
        df.limit(0).write.jdbc(self.url, staging_table, properties=self.properties)
        try:
            writer = df.write.options(
                batchsize=INSERT_BATCH_ROWS, numPartitions=self.connections
            )
            writer.jdbc(
                self.url, staging_table, mode="append", properties=self.properties
            )
            yield staging_table
        finally:
            self.execute(f"DROP TABLE {staging_table}")

    def _fetch(
        self, table_name: str, source: str, predicates: list[str], *extra_columns: str
    ) -> DataFrame:
        """Read a table's columns from ``source``, one partition per predicate. Predicates may also use ``extra_columns``."""
        table = self.definition(table_name)
        select_list = ", ".join(
            f'{in_transit(column)} AS "{column}"'
            for column in (*table.columns, *extra_columns)
        )
        df = self.spark.read.jdbc(
            self.url,
            f"(SELECT {select_list} FROM {source}) stored",
            predicates=predicates,
            properties={**self.properties, "fetchsize": str(INSERT_BATCH_ROWS)},
        )
        return table.conform(df)

    def _connect(self) -> closing:
        java = self.spark._jvm.java
        properties = java.util.Properties()
        for name, value in self.properties.items():
            properties.setProperty(name, value)
        return closing(java.sql.DriverManager.getConnection(self.url, properties))

    def _ask(self, sql: str) -> str | None:
        """Execute a query and return its scalar result."""
        with self._connect() as connection, closing(
            connection.createStatement()
        ) as statement:
            (value,) = _iter_column_values(statement.executeQuery(sql), 1)
            return value

    def _catalog(
        self, method_name: str, table_name: str, column: str, *args
    ) -> set[str]:
        """Call a JDBC ``DatabaseMetaData`` method for a table and return the values of ``column`` in the result."""
        with self._connect() as connection:
            method = getattr(connection.getMetaData(), method_name)
            return set(
                _iter_column_values(
                    method(
                        connection.getCatalog(),
                        connection.getSchema(),
                        table_name,
                        *args,
                    ),
                    column,
                )
            )

    def _create_if_missing(self, table: Table) -> None:
        if table.name in self._catalog("getTables", table.name, "TABLE_NAME", None):
            return
        column_definitions = ", ".join(
            f'"{column}" {self.dialect.column_type(table, column)}{" NOT NULL" if column in table.key else ""}'
            for column in table.columns
        )
        self.execute(
            f'CREATE TABLE "{table.name}" ({column_definitions}, PRIMARY KEY ({quoted_names(table.key)}))'
        )

    def _key_ranges(self, table_name: str) -> list[str]:
        """Build range predicates that partition the table evenly, in one pass over its primary key index."""
        key = TABLES[table_name].key
        lower_bounds = ["1 = 1"]
        with self._connect() as connection, closing(
            connection.createStatement()
        ) as statement:
            while True:
                result_set = statement.executeQuery(
                    f'SELECT {quoted_names(key)} FROM "{table_name}" WHERE {lower_bounds[-1]} ORDER BY {quoted_names(key)} '
                    f"OFFSET {self.rows_per_read} ROWS FETCH NEXT 1 ROWS ONLY"
                )
                if not result_set.next():
                    break
                lower_bounds.append(
                    self.dialect.key_at_least(
                        key, [result_set.getObject(column) for column in key]
                    )
                )
        return [
            f"{lower} AND NOT ({upper})" for lower, upper in pairwise(lower_bounds)
        ] + [lower_bounds[-1]]
