"""The coffee market's data model: units, the star schema, its constraints and the marts."""

from marketpanel.schema import Rule, Table

# Quantities are published in thousands of 60 kg bags.
UNIT = "1000 60 KG BAGS"
KG_PER_UNIT = 60_000

# Source attributes to load, mapped to their fact columns. All others are components or totals
# of these and would be double-counted.
MEASURES = {
    "Production": "production_kg",
    "Imports": "imports_kg",
    "Exports": "exports_kg",
    "Domestic Consumption": "domestic_consumption_kg",
    "Beginning Stocks": "beginning_stocks_kg",
    "Ending Stocks": "ending_stocks_kg",
}

# Valid year range. It also caps the fact rows per country, so a window partitioned by country
# stays small regardless of the number of source observations.
FIRST_YEAR = 1960
LAST_YEAR = 2035

# Years over which growth is measured.
HORIZON_YEARS = 5

ISO3_LENGTH = 6
ISO2_LENGTH = 5

# Values that differ by at least this factor, in either direction, suggest a unit conversion error
# involving the 60 kg bag size.
SCALE_ERROR_FACTOR = 30

# Key that identifies one published value.
CELL_KEY = ("country_name", "market_year", "attribute_description")
CELL_COLUMNS = {
    "country_name": "string",
    "market_year": "int",
    "attribute_description": "string",
}

# Header aliases for the country register, after trimming, upper-casing and removing underscores.
REGISTER_HEADERS = {
    "ISO2 CODE": "iso2",
    "ISO2CODE": "iso2",
    "ISO3 CODE": "iso3",
    "ISO3CODE": "iso3",
    "LABEL EN": "country_name",
    "CONTINENT": "continent",
    "REGION": "region",
}

VALUE_TYPE = "decimal(24,4)"
QUANTITY_TYPE = "decimal(38,4)"
REASON_COLUMN = {"reason": "string"}


def decade_of(year_col: str) -> str:
    """Return a partition expression that separates stable decades from those still being revised."""
    return f"least(greatest({year_col}, {FIRST_YEAR}), {LAST_YEAR}) div 10 * 10"


def _year_rule(year_col: str) -> Rule:
    return Rule(
        "year_range", year_col, f"{year_col} BETWEEN {FIRST_YEAR} AND {LAST_YEAR}"
    )


NAMES = Table(
    "staging.names",
    {
        "source_name": "string",
        "iso3": "string",
        "status": "string",
        "row_count": "bigint",
        "first_year": "int",
        "last_year": "int",
    },
    key=("source_name",),
    reject_columns={"bad_target": "string", **REASON_COLUMN},
)

REPORTED = Table(
    "staging.reported",
    {
        "source_name": "string",
        "market_year": "int",
        **dict.fromkeys(MEASURES.values(), QUANTITY_TYPE),
    },
    key=("source_name", "market_year"),
    partition=decade_of("market_year"),
)

APPLIED_REVISIONS = Table(
    "staging.revisions",
    {
        **CELL_COLUMNS,
        "revision_id": "bigint",
        "published_at": "timestamp_ntz",
        "value": VALUE_TYPE,
    },
    key=CELL_KEY,
    partition=decade_of("market_year"),
)

UNRESOLVED_REVISIONS = Table(
    "rejects.revisions",
    {**APPLIED_REVISIONS.columns, **REASON_COLUMN},
    key=("revision_id",),
)

# Country-year keys changed by merges since the last mart refresh.
PENDING_KEYS = Table("staging.pending_keys", {"iso3": "string", "market_year": "int"})

# Per-year sums and row counts, which merges update incrementally by the delta (new minus old).
YEAR_TALLIES = Table(
    "staging.year_tallies",
    {
        "year": "int",
        **dict.fromkeys(("facts", "consumers", "producers"), "bigint"),
        **dict.fromkeys(("consumption_kg", "production_kg"), QUANTITY_TYPE),
    },
    key=("year",),
)

DIM_COUNTRY = Table(
    "core.dim_country",
    dict.fromkeys(("iso3", "country_name", "iso2", "continent", "region"), "string"),
    key=("iso3",),
    rules=(
        Rule("iso3_missing", "iso3", "iso3 IS NOT NULL"),
        Rule("name_missing", "country_name", "country_name IS NOT NULL"),
        Rule("iso3_too_long", "iso3", f"length(iso3) <= {ISO3_LENGTH}"),
        Rule("iso2_too_long", "iso2", f"length(iso2) <= {ISO2_LENGTH}"),
    ),
    reject_columns=REASON_COLUMN,
)

FACT_COFFEE = Table(
    "core.fact_coffee",
    {
        "iso3": "string",
        "market_year": "int",
        **dict.fromkeys(MEASURES.values(), QUANTITY_TYPE),
    },
    key=("iso3", "market_year"),
    rules=(
        _year_rule("market_year"),
        Rule("negative_production", "production_kg", "production_kg >= 0"),
        Rule(
            "negative_consumption",
            "domestic_consumption_kg",
            "domestic_consumption_kg >= 0",
        ),
    ),
    parent=DIM_COUNTRY,
    partition=decade_of("market_year"),
    reject_columns=REASON_COLUMN,
)

FACT_POPULATION = Table(
    "core.fact_population",
    {"iso3": "string", "year": "int", "population": "bigint"},
    key=("iso3", "year"),
    rules=(
        _year_rule("year"),
        Rule("negative_population", "population", "population >= 0"),
    ),
    parent=DIM_COUNTRY,
    reject_columns={"copies": "bigint", **REASON_COLUMN},
)

_COUNTRY = {"iso3": "string", "country_name": "string", "continent": "string"}

CONSUMPTION_PER_CAPITA = Table(
    "marts.consumption_per_capita",
    {
        **_COUNTRY,
        "year": "int",
        "domestic_consumption_kg": QUANTITY_TYPE,
        "population": "bigint",
        "kg_per_capita": "double",
    },
    key=("iso3", "year"),
    partition=decade_of("year"),
)

MARKET_GROWTH = Table(
    "marts.market_growth",
    {
        "iso3": "string",
        "year": "int",
        "consumption": QUANTITY_TYPE,
        "consumption_5y_ago": QUANTITY_TYPE,
        "cagr_5y": "double",
    },
    key=("iso3", "year"),
    partition=decade_of("year"),
)

MARKET_SCORECARD = Table(
    "marts.market_scorecard",
    {
        **_COUNTRY,
        "latest_year": "int",
        "market_size_kg": QUANTITY_TYPE,
        "kg_per_capita": "double",
        "population": "bigint",
        "cagr_5y": "double",
        "size_score": "double",
        "growth_score": "double",
        "population_score": "double",
    },
    key=("iso3",),
)

GLOBAL_TREND = Table(
    "marts.global_trend",
    {
        "year": "int",
        "world_consumption_kg": QUANTITY_TYPE,
        "world_production_kg": QUANTITY_TYPE,
    },
    key=("year",),
)

PER_CAPITA_GROWTH = Table(
    "marts.per_capita_growth",
    {
        **_COUNTRY,
        "population": "bigint",
        "per_capita_5y_ago": "double",
        "per_capita_now": "double",
        "per_capita_growth_5y": "double",
    },
    key=("iso3",),
)

STAGING = (
    NAMES,
    REPORTED,
    APPLIED_REVISIONS,
    UNRESOLVED_REVISIONS,
    PENDING_KEYS,
    YEAR_TALLIES,
)
CORE = (DIM_COUNTRY, FACT_COFFEE, FACT_POPULATION)
MARTS = (
    CONSUMPTION_PER_CAPITA,
    MARKET_GROWTH,
    MARKET_SCORECARD,
    GLOBAL_TREND,
    PER_CAPITA_GROWTH,
)
