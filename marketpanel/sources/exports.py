"""Parse the publishers' CSV exports from a table of numbered lines.

Column order can vary between files. Headers are parsed into one layout row per file and joined
to the data lines, so any number of files of any size can be read in a single pass.
"""

from collections.abc import Callable, Mapping
from dataclasses import dataclass, field
from datetime import date
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketpanel import model
from marketpanel.functions.csv_fields import (
    NUMBER_FORMAT,
    YEAR_FORMAT,
    as_number,
    as_text,
    field_at,
    is_invalid_number,
    split_fields,
)
from marketpanel.functions.sql import literal, literals
from marketpanel.operators.joins import union_all
from marketpanel.runtime.scratch import materialize


@dataclass(frozen=True, eq=False)
class Dialect:
    """The CSV format of one source's files.

    Attributes:
        columns: Mapping of output column name to CSV header.
        required: Required headers. A file missing any of them is rejected.
        numbers: The format and data type of each numeric column.
        has_year_columns: Whether columns with a year as their header are read as numeric values.
    """

    source: str
    columns: Mapping[str, str]
    required: tuple[str, ...]
    separator: str = ","
    header_line: int = 1
    header_aliases: Mapping[str, str] = field(default_factory=dict)
    numbers: Mapping[str, tuple[str, str]] = field(default_factory=dict)
    has_year_columns: bool = False


OBSERVATIONS = Dialect(
    "observations",
    columns={
        "country_code": "Country_Code",
        "country_name": "Country_Name",
        "market_year": "Market_Year",
        "attribute_description": "Attribute_Description",
        "unit_description": "Unit_Description",
        "value": "Value",
    },
    required=("Country_Name", "Market_Year", "Attribute_Description", "Value"),
    numbers={
        "market_year": (YEAR_FORMAT, "int"),
        "value": (NUMBER_FORMAT, model.VALUE_TYPE),
    },
)
CODES = Dialect(
    "codes",
    columns={name: name for name in model.DIM_COUNTRY.columns},
    required=("iso3", "country_name"),
    separator=";",
    header_aliases=model.REGISTER_HEADERS,
)
POPULATION = Dialect(
    "population",
    columns={"country_name": "Country Name", "country_code": "Country Code"},
    required=("Country Code",),
    header_line=5,
    has_year_columns=True,
)
OVERRIDES = Dialect(
    "overrides",
    columns={name: name for name in ("source_name", "iso3", "action", "note")},
    required=("source_name", "iso3", "action"),
)
DIALECTS = (OBSERVATIONS, CODES, POPULATION, OVERRIDES)

_SOURCE_NAMES = literals(dialect.source for dialect in DIALECTS)


def _case_by_source(build_expr: Callable[[Dialect], object]) -> str:
    """Build a CASE expression on ``source`` with a branch per dialect; null for unknown sources."""
    cases = " ".join(f"WHEN {literal(d.source)} THEN {build_expr(d)}" for d in DIALECTS)
    return f"CASE source {cases} END"


HEADER_LINE = _case_by_source(lambda dialect: dialect.header_line)


def _is_year(dialect: Dialect, header_expr: str) -> str:
    return (
        rf"{header_expr} RLIKE r'\A *{YEAR_FORMAT} *\z'"
        if dialect.has_year_columns
        else "false"
    )


def _canonical_name(dialect: Dialect, header_expr: str) -> str:
    cases = [f"WHEN {_is_year(dialect, header_expr)} THEN string(int({header_expr}))"]
    for alias, name in dialect.header_aliases.items():
        alias_pattern = alias.replace(" ", "[ _]")
        cases.append(
            rf"WHEN {header_expr} RLIKE r'(?iu)\A *{alias_pattern} *\z' THEN {literal(name)}"
        )
    return f"CASE {' '.join(cases)} ELSE {header_expr} END"


def _evaluate_once(aliased_expr: str) -> str:
    """Wrap an aliased expression so that it is evaluated only once per row.

    Otherwise, predicate pushdown copies it into every downstream filter that references it.
    """
    return f"inline(array(struct({aliased_expr})))"


def _header_errors_sql(names_expr: str) -> str:
    """Build a SQL array of the missing and duplicate column errors for a header's column names."""
    required_expr = _case_by_source(
        lambda dialect: f"array({literals(dialect.required)})"
    )
    duplicates_expr = f"filter({names_expr}, (name, i) -> name <> '' AND array_position({names_expr}, name) <= i)"
    return f"""concat(
        transform(array_except({required_expr}, {names_expr}),
                  name -> struct(name AS column_name, 'missing_column' AS problem)),
        transform(array_distinct({duplicates_expr}),
                  name -> struct(name AS column_name, 'repeated_column' AS problem)))"""


class Exports:
    """Parser for CSV files given as ``lines``: ``source``, 1-based ``line_no`` and ``line_text``.

    ``source`` and any additional columns form the file key and must not be null. If the key
    includes the column named by ``delivery``, each of its values identifies a delivery; otherwise
    all files belong to a single delivery.
    """

    def __init__(self, lines_df: DataFrame, delivery: str = "snapshot_date"):
        self.lines = lines_df
        self.file_key = [
            name for name in lines_df.columns if name not in ("line_no", "line_text")
        ]
        self.delivery_key = [name for name in self.file_key if name == delivery]

    def _header_columns(self) -> DataFrame:
        """Return one row per file that has a parseable header, with its ``columns`` as an array."""
        header_line_numbers = ", ".join(
            sorted({str(dialect.header_line) for dialect in DIALECTS})
        )
        header_expr = r"regexp_replace(line_text, r'\A\x{FEFF}', '') AS header"
        fields_expr = _case_by_source(
            lambda dialect: split_fields("header", dialect.separator)
        )
        column_expr = f"""struct(
            i + 1 AS position,
            text AS raw_header,
            {_case_by_source(lambda dialect: _canonical_name(dialect, "text"))} AS column_name,
            {_case_by_source(lambda dialect: _is_year(dialect, "text"))} AS is_year)"""
        raw_headers_expr = (
            f"transform({fields_expr}, field -> coalesce({as_text('field')}, ''))"
        )
        return (
            self.lines.filter(
                f"line_no IN ({header_line_numbers}) AND line_no = {HEADER_LINE}"
            )
            .selectExpr(*self.file_key, _evaluate_once(header_expr))
            .filter("header <> ''")
            .selectExpr(
                *self.file_key,
                _evaluate_once(
                    f"transform({raw_headers_expr}, (text, i) -> {column_expr}) columns"
                ),
            )
            .filter("columns IS NOT NULL")
        )

    def headers(self) -> DataFrame:
        """Return one row per header field with its ``position``, raw text and canonical name."""
        return self._header_columns().selectExpr(*self.file_key, "inline(columns)")

    @cached_property
    def _layouts(self) -> DataFrame:
        problems_expr = f"{_header_errors_sql('columns.column_name')} AS problems"
        return materialize(self._header_columns().selectExpr("*", problems_expr))

    def files(self) -> DataFrame:
        """Return one row per file with an array of header ``problems``, null for unknown sources."""
        problems_expr = f"coalesce(problems, {_header_errors_sql('CAST(array() AS array<string>)')}) AS problems"
        return (
            self.lines.select(*self.file_key)
            .distinct()
            .join(self._layouts, self.file_key, "left")
            .selectExpr(*self.file_key, problems_expr)
        )

    def column_problems(self) -> DataFrame:
        """Return missing or duplicate columns per file, and missing sources per delivery."""
        missing_sources_expr = (
            f"explode(array_except(array({_SOURCE_NAMES}), present)) AS source"
        )
        missing_sources_df = (
            self.lines.select(*self.delivery_key, "source")
            .distinct()
            .groupBy(*self.delivery_key)
            .agg(F.expr("collect_set(source) AS present"))
            .selectExpr(
                *self.delivery_key, missing_sources_expr, "'missing_file' AS problem"
            )
        )
        header_errors_df = self.files().selectExpr(*self.file_key, "inline(problems)")
        return union_all([header_errors_df, missing_sources_df])

    def parse(self, dialect: Dialect) -> DataFrame:
        """Parse the source's data lines into typed columns, skipping files with invalid headers.

        A malformed line has a ``reason`` and keeps its ``line_text``; both are null otherwise.
        Year columns are combined into a ``series`` map. Pass the result to :func:`records` and
        :func:`find_malformed_lines`, materializing it first if both are needed.
        """
        data_filter = f"line_no > {dialect.header_line} AND line_text <> ''"
        return self.read_fields(self.lines.filter(data_filter), dialect)

    def read_fields(self, lines_df: DataFrame, dialect: Dialect) -> DataFrame:
        """Parse the given lines like :meth:`parse`. They need enough key columns to identify a file."""
        source_filter = f"source = {literal(dialect.source)}"
        layouts_df = self._layouts.filter(
            f"{source_filter} AND size(problems) = 0"
        ).selectExpr(
            *self.file_key,
            "size(columns) AS width",
            "filter(columns, c -> c.is_year) AS years",
            *(
                f"int(array_position(columns.column_name, {literal(header)})) AS {name}_at"
                for name, header in dialect.columns.items()
            ),
        )
        value_exprs, has_invalid_number = _build_field_exprs(dialect)
        reason_expr = f"""
            CASE WHEN fields IS NULL THEN 'quoting'
                 WHEN size(fields) > width THEN 'too_many_fields'
                 WHEN {has_invalid_number} THEN 'bad_number' END AS reason"""
        return (
            lines_df.filter(source_filter)
            .join(
                layouts_df, [name for name in self.file_key if name in lines_df.columns]
            )
            .selectExpr(
                "*",
                _evaluate_once(
                    f"{split_fields('line_text', dialect.separator)} AS fields"
                ),
            )
            .selectExpr("*", _evaluate_once(reason_expr))
            .selectExpr(
                *self.file_key,
                *lines_df.drop(*self.file_key, "line_text").columns,
                "reason",
                "if(reason IS NULL, NULL, line_text) AS line_text",
                *value_exprs,
            )
        )


def _build_field_exprs(dialect: Dialect) -> tuple[list[str], str]:
    """Build typed column SQL and an invalid-number predicate for lines joined to their layout."""
    value_exprs = []
    invalid_number_conditions = ["false"]
    for name in dialect.columns:
        field_expr = field_at("fields", f"{name}_at")
        if name in dialect.numbers:
            number_format, data_type = dialect.numbers[name]
            value_exprs.append(f"{as_number(field_expr, data_type)} AS {name}")
            invalid_number_conditions.append(
                is_invalid_number(field_expr, number_format)
            )
        else:
            value_exprs.append(f"{as_text(field_expr)} AS {name}")
    if dialect.has_year_columns:
        year_field_expr = field_at("fields", "y.position")
        entry_expr = f"(int(y.column_name), bigint({as_number(year_field_expr, model.VALUE_TYPE)}))"
        value_exprs.append(
            f"map_from_entries(transform(years, y -> {entry_expr})) AS series"
        )
        invalid_number_conditions.append(
            f"exists(years, y -> {is_invalid_number(year_field_expr, NUMBER_FORMAT)})"
        )
    return value_exprs, " OR ".join(invalid_number_conditions)


def records(parsed_df: DataFrame) -> DataFrame:
    """Return the valid lines as typed rows."""
    return parsed_df.filter("reason IS NULL").drop("source", "reason", "line_text")


def find_malformed_lines(*parsed_dfs: DataFrame) -> DataFrame:
    """Return the lines that failed to parse against their header, each with its ``reason``."""
    value_columns = {name for dialect in DIALECTS for name in dialect.columns} | {
        "series"
    }
    return union_all(
        df.filter("reason IS NOT NULL").drop(*value_columns) for df in parsed_dfs
    )


def collect_delivery_dates(df: DataFrame) -> list[date]:
    """Collect the distinct ``snapshot_date`` values, one per delivery, oldest first."""
    return sorted(row[0] for row in df.select("snapshot_date").distinct().collect())
