"""Publish tables to a relational database over JDBC, with database-enforced constraints.

A Spark JDBC write commits per task, so it is neither atomic nor idempotent. Spark therefore only
loads staging tables, in parallel. A single database transaction then swaps in the deduplicated
rows, so readers see all tables change atomically and task retries cannot introduce duplicates.

The SQL is written for PostgreSQL and Apache Derby.
"""

import logging
import os
import re
import uuid
from collections.abc import Collection, Iterable, Iterator, Mapping
from contextlib import contextmanager
from dataclasses import dataclass
from functools import partial
from urllib.parse import urlparse

from pyspark.sql import DataFrame, SparkSession

from marketpanel.operators.reshape import conform_columns
from marketpanel.runtime.scratch import is_local_mode, new_scratch_path
from marketpanel.runtime.threads import run_concurrently
from marketpanel.schema import Table

log = logging.getLogger(__name__)

URL_SETTING = "spark.marketpanel.database.url"
ENVIRONMENT_PREFIX = "MARKETPANEL_DB_"

# Maximum concurrent connections per staging table, and rows per JDBC batch.
WRITE_OPTIONS = {"numPartitions": 8, "batchsize": 10_000}

# Registers drivers from jars added to Spark with the JDBC DriverManager.
_DRIVER_REGISTRY = "org.apache.spark.sql.execution.datasources.jdbc.DriverRegistry"


@dataclass(frozen=True)
class _TypeLimits:
    """A database's widest text type and maximum decimal precision."""

    text: str
    precision: int

    def in_spark(self, data_type: str) -> str:
        return data_type.replace("decimal(38", f"decimal({self.precision}")

    def in_sql(self, data_type: str) -> str:
        return {"string": self.text, "double": "DOUBLE PRECISION"}.get(
            data_type, self.in_spark(data_type)
        )


_POSTGRESQL_LIMITS = _TypeLimits("TEXT", 38)
_DERBY_LIMITS = _TypeLimits("VARCHAR(32672)", 31)


def new_embedded_url(spark: SparkSession) -> str:
    """Return the JDBC URL of a new embedded Derby database for local development."""
    scratch_uri = urlparse(new_scratch_path(spark, "database"))
    if not is_local_mode(spark) or scratch_uri.scheme != "file":
        raise ValueError(
            "a cluster needs the JDBC URL of a database that its executors can reach"
        )
    return f"jdbc:derby:{scratch_uri.path};create=true"


class Database:
    """JDBC client for ``url``. ``properties`` may include ``user``, ``password`` and ``driver``."""

    def __init__(
        self, spark: SparkSession, url: str, properties: Mapping[str, str] | None = None
    ):
        self.spark = spark
        self.url = url
        self.properties = dict(properties or {})
        self._types = (
            _DERBY_LIMITS if url.startswith("jdbc:derby:") else _POSTGRESQL_LIMITS
        )

    def query(self, sql: str) -> DataFrame:
        """Push a query down to the database and return its result."""
        reader = self.spark.read.format("jdbc")
        return reader.options(url=self.url, query=sql, **self.properties).load()

    def replace_tables(self, table_dfs: Mapping[Table, DataFrame]) -> None:
        """Atomically overwrite the tables, creating missing ones. Parent tables must come first."""
        staging_names = {table: f"stage_{uuid.uuid4().hex}" for table in table_dfs}
        try:
            load_jobs = (
                partial(self._fill, staging_names[t], t, df)
                for t, df in table_dfs.items()
            )
            run_concurrently(self.spark, *load_jobs)
            with self._transaction() as statement:
                existing = [
                    table
                    for table in table_dfs
                    if _table_exists(statement, table.short_name)
                ]
                for sql in self.swap_statements(staging_names, existing):
                    statement.execute(sql)
        finally:
            with self._transaction() as statement:
                for name in staging_names.values():
                    if _table_exists(statement, name):
                        statement.execute(f"DROP TABLE {name}")

    def swap_statements(
        self, staging_names: Mapping[Table, str], existing: Collection[Table]
    ) -> Iterator[str]:
        """Yield the SQL for the transaction that overwrites the target tables from staging.

        Existing tables are emptied rather than dropped, to preserve grants and views. New tables
        get their key constraints after loading, so the keys can be validated in bulk.
        """
        for table in reversed(list(existing)):
            yield f"DELETE FROM {table.short_name}"
        for table, staging_name in staging_names.items():
            if table not in existing:
                yield _create_sql(table, self._types)
            yield _insert_sql(table, staging_name, self._types)
            if table not in existing:
                yield from _key_constraints_sql(table)

    def _fill(self, staging_name: str, table: Table, df: DataFrame) -> None:
        column_types = {
            column: self._types.in_spark(data_type)
            for column, data_type in table.columns.items()
        }
        writer = conform_columns(df, column_types).write.options(**WRITE_OPTIONS)
        string_key_defs = [
            f"{key} {self._types.text}"
            for key in table.key
            if column_types[key] == "string"
        ]
        if self._types is _DERBY_LIMITS and string_key_defs:
            # Spark would otherwise store string keys as CLOBs.
            writer = writer.option("createTableColumnTypes", ", ".join(string_key_defs))
        writer.jdbc(self.url, staging_name, properties=self.properties)

    @contextmanager
    def _transaction(self) -> Iterator:
        """Yield a JDBC statement, committing on success and rolling back on error."""
        java = self.spark._jvm.java
        if driver := self.properties.get("driver"):
            getattr(self.spark._jvm, _DRIVER_REGISTRY).register(driver)
        properties = java.util.Properties()
        for name, value in self.properties.items():
            properties.setProperty(name, value)
        connection = java.sql.DriverManager.getConnection(self.url, properties)
        try:
            connection.setAutoCommit(False)
            yield connection.createStatement()
            connection.commit()
        finally:
            connection.rollback()
            connection.close()


def connect(
    spark: SparkSession,
    url: str | None = None,
    properties: Mapping[str, str] | None = None,
    fallback_to_embedded: bool = False,
) -> Database:
    """Return a database client configured from the arguments, falling back to the environment.

    Reads ``MARKETPANEL_DB_{URL,USER,PASSWORD,DRIVER}``, so no password has to appear on the
    command line. The URL may also be set in the Spark session config.
    """
    option_names = ("url", "user", "password", "driver")
    env_options = {
        n: value
        for n in option_names
        if (value := os.environ.get(ENVIRONMENT_PREFIX + n.upper()))
    }
    default_url = env_options.pop("url", None) or spark.conf.get(URL_SETTING, None)
    if not (url := url or default_url):
        if not fallback_to_embedded:
            raise ValueError(
                f"name a database by its JDBC URL, or in {ENVIRONMENT_PREFIX}URL"
            )
        url = new_embedded_url(spark)
        log.warning(
            "no database is named; using a temporary one that only this process sees"
        )
    return Database(spark, url, env_options | dict(properties or {}))


def _table_exists(statement, name: str) -> bool:
    connection = statement.getConnection()
    metadata = connection.getMetaData()
    stored_name = name.upper() if metadata.storesUpperCaseIdentifiers() else name
    result_set = metadata.getTables(None, connection.getSchema(), stored_name, None)
    try:
        return result_set.next()
    finally:
        result_set.close()


def _quote_identifiers(names: Iterable[str]) -> str:
    return ", ".join(f'"{name}"' for name in names)


def _create_sql(table: Table, type_limits: _TypeLimits) -> str:
    definitions = [
        f'"{name}" {type_limits.in_sql(data_type)}'
        + (" NOT NULL" if name in table.key else "")
        for name, data_type in table.columns.items()
    ]
    for rule in table.rules:
        # Derby measures length in UTF-16 code units and would reject some codes of valid length.
        if type_limits is _DERBY_LIMITS and rule.condition.startswith("length("):
            continue
        condition = re.sub(rf"\b{rule.column}\b", f'"{rule.column}"', rule.condition)
        definitions.append(
            f"CONSTRAINT {table.short_name}_{rule.name} CHECK ({condition})"
        )
    return f"CREATE TABLE {table.short_name} ({', '.join(definitions)})"


def _insert_sql(table: Table, staging_name: str, type_limits: _TypeLimits) -> str:
    cast_exprs = (
        f'CAST("{name}" AS {type_limits.in_sql(data_type)})'
        for name, data_type in table.columns.items()
    )
    return (
        f"INSERT INTO {table.short_name} ({_quote_identifiers(table.columns)})"
        f" SELECT DISTINCT {', '.join(cast_exprs)} FROM {staging_name}"
    )


def _key_constraints_sql(table: Table) -> Iterator[str]:
    alter_prefix = f"ALTER TABLE {table.short_name} ADD"
    yield f"{alter_prefix} PRIMARY KEY ({_quote_identifiers(table.key)})"
    if parent := table.parent:
        yield f"{alter_prefix} FOREIGN KEY ({_quote_identifiers(parent.key)}) REFERENCES {parent.short_name}"
