"""Tests for publishing to the embedded Derby database that ships with Spark."""

import uuid
from decimal import Decimal

import pytest
from py4j.protocol import Py4JJavaError

from marketpanel import model
from marketpanel.sources.database import Database, connect
from tests.support import assert_rows, create_df, collect_sorted_rows

VALID_ROWS = {
    model.DIM_COUNTRY: [
        ("AAA", "Côte d'Alba Шец", "NA", None, ""),
        ("BBB", "Borea", "𝔅𝔬𝔯", "W", None),
    ],
    model.FACT_COFFEE: [
        ("AAA", 2020, Decimal("123456789012345678901.0001"), Decimal(-1), *[None] * 4)
    ],
    model.FACT_POPULATION: [("AAA", 2020, 7_000_000_000)],
}


def publish(database, rows_by_table):
    database.replace_tables(
        {t: create_df(database.spark, t.ddl, rows_by_table[t]) for t in model.CORE}
    )


def assert_database_contents(database, rows_by_table):
    for table in model.CORE:
        assert_rows(
            database.query(f"SELECT * FROM {table.short_name}"), rows_by_table[table]
        )
    assert collect_sorted_rows(
        database.query("SELECT count(*) n FROM sys.systables WHERE tabletype = 'T'")
    ) == [(3,)]


@pytest.fixture
def database(spark):
    database = Database(spark, f"jdbc:derby:memory:{uuid.uuid4().hex};create=true")
    publish(database, VALID_ROWS)
    return database


def test_publish_preserves_values_and_removes_duplicate_writes(database):
    publish(database, {table: rows * 2 for table, rows in VALID_ROWS.items()})
    assert_database_contents(database, VALID_ROWS)


def test_publish_overwrites_existing_rows(database):
    empty_tables = dict.fromkeys(model.CORE, [])
    publish(database, empty_tables)
    assert_database_contents(database, empty_tables)


@pytest.mark.parametrize(
    "row", [("AAA", 2020, 1), ("ZZZ", 2020, 1), ("AAA", 1959, 1), ("BBB", 2020, -1)]
)
def test_constraint_violation_rolls_back_publish(database, row):
    with pytest.raises(Py4JJavaError, match="constraint"):
        publish(
            database,
            VALID_ROWS
            | {model.FACT_POPULATION: [*VALID_ROWS[model.FACT_POPULATION], row]},
        )
    assert_database_contents(database, VALID_ROWS)


def test_connect_reads_settings_from_environment(spark, database, monkeypatch):
    with pytest.raises(ValueError, match="MARKETPANEL_DB_URL"):
        connect(spark)
    # Dummy credentials for this test.
    properties = {"user": "APP", "password": "made-up"}
    properties["driver"] = "org.apache.derby.jdbc.EmbeddedDriver"
    for name, value in (properties | {"url": database.url}).items():
        monkeypatch.setenv(f"MARKETPANEL_DB_{name.upper()}", value)
    env_database = connect(spark, properties={"password": "given"})
    assert env_database.properties == properties | {"password": "given"}
    publish(env_database, VALID_ROWS)
    assert_database_contents(env_database, VALID_ROWS)


def test_generates_postgresql_swap_statements(spark):
    staging_tables = {model.DIM_COUNTRY: "stage_a", model.FACT_POPULATION: "stage_b"}
    postgresql = Database(spark, "jdbc:postgresql://unused/market")
    initial_statements = list(postgresql.swap_statements(staging_tables, existing=[]))
    assert (
        'CONSTRAINT dim_country_iso3_too_long CHECK (length("iso3") <= 6)'
        in initial_statements[0]
    )
    assert initial_statements[2:] == [
        'ALTER TABLE dim_country ADD PRIMARY KEY ("iso3")',
        'CREATE TABLE fact_population ("iso3" TEXT NOT NULL, "year" int NOT NULL,'
        ' "population" bigint,'
        ' CONSTRAINT fact_population_year_range CHECK ("year" BETWEEN 1960 AND 2035),'
        ' CONSTRAINT fact_population_negative_population CHECK ("population" >= 0))',
        'INSERT INTO fact_population ("iso3", "year", "population") SELECT DISTINCT'
        ' CAST("iso3" AS TEXT), CAST("year" AS int), CAST("population" AS bigint) FROM stage_b',
        'ALTER TABLE fact_population ADD PRIMARY KEY ("iso3", "year")',
        'ALTER TABLE fact_population ADD FOREIGN KEY ("iso3") REFERENCES dim_country',
    ]
    assert list(
        postgresql.swap_statements(staging_tables, existing=staging_tables)
    ) == [
        "DELETE FROM fact_population",
        "DELETE FROM dim_country",
        initial_statements[1],
        initial_statements[4],
    ]
