"""Read CSV deliveries from shared storage and restore archived lines as files.

A large file may be stored as consecutive chunks in ``first_line=N`` directories. The chunks are
read as one logical file, with the parent directory's path and the original line numbers.
"""

from collections.abc import Mapping, Sequence
from functools import partial

from pyspark.sql import DataFrame, DataFrameReader, SparkSession
from pyspark.sql.streaming import DataStreamReader

from marketpanel.functions.sql import literal, literals
from marketpanel.operators.constraints import enforce
from marketpanel.operators.joins import union_all
from marketpanel.operators.ordering import (
    count_within_blocks,
    assign_row_numbers,
    top_k,
)
from marketpanel.runtime.files import Folder
from marketpanel.runtime.scratch import materialize
from marketpanel.runtime.threads import run_concurrently
from marketpanel.sources.exports import (
    DIALECTS,
    HEADER_LINE,
    Dialect,
    Exports,
    find_malformed_lines,
)

# Delivery name -> source name -> full paths.
DeliveryPaths = Mapping[str, Mapping[str, list[str]]]

LINES_PER_CHUNK = 1_000_000

# A file's sequence number in its source: from a "file_no=N" directory or its name's last number.
FILE_NO = r"""coalesce(
    try_cast(regexp_extract(file_path, r'/file_no=(-?[0-9]+)(/|\z)', 1) AS bigint),
    try_cast(regexp_extract(file_path, r'([0-9]+)[^/0-9]*\z', 1) AS bigint),
    0)"""

_CHUNK_MARKER = "'/first_line='"
_BLOCK_START_COLUMN = "file_block_start"
_MAX_HEADER_LINE = max(dialect.header_line for dialect in DIALECTS)


def find_sources(spark: SparkSession, source_dir: str) -> dict[str, list[str]]:
    """Return the paths of each source in a delivery directory.

    Matches files and directories prefixed with the source name, such as ``codes.csv``,
    ``codes-2.csv`` or ``codes/``, and partition directories such as ``source=codes/``.
    """
    folder = Folder(spark, source_dir)
    names = folder.glob("*")
    return {
        dialect.source: [
            folder.path(name)
            for name in names
            if name.removeprefix("source=").startswith(dialect.source)
        ]
        for dialect in DIALECTS
    }


def scan_text(
    reader: DataFrameReader | DataStreamReader, paths: str | list[str]
) -> DataFrame:
    """Read all lines under ``paths``, including blank ones, with file and split metadata."""
    chunk_start_expr = f"substring_index(substring_index(_metadata.file_path, {_CHUNK_MARKER}, -1), '/', 1)"
    return reader.text(paths, lineSep="\n", recursiveFileLookup=True).selectExpr(
        f"substring_index(_metadata.file_path, {_CHUNK_MARKER}, 1) AS file_path",
        f"if(contains(_metadata.file_path, {_CHUNK_MARKER}), bigint({chunk_start_expr}), 1) AS first_line",
        "_metadata.file_block_start",
        r"if(endswith(value, '\r'), left(value, length(value) - 1), value) AS line_text",
    )


def number_lines(text: DataFrame, spark: SparkSession | None = None) -> DataFrame:
    """Add ``line_no`` to the unmodified output of :func:`scan_text`.

    Line numbers are exact even when a large file is split across many tasks.
    """
    return _add_line_numbers(
        materialize(count_within_blocks(text, _BLOCK_START_COLUMN), spark),
        ["file_path"],
    )


def _add_line_numbers(counted_df: DataFrame, file_key: Sequence[str]) -> DataFrame:
    return assign_row_numbers(
        counted_df, "place", [*file_key, "first_line"]
    ).selectExpr(
        f"* EXCEPT (place, first_line, {_BLOCK_START_COLUMN})",
        "first_line + place - 1 AS line_no",
    )


class Deliveries:
    """Reader for the CSV files of one or more deliveries.

    Every file's header is validated first. All deliveries with valid headers are then parsed in
    a single pass and materialized only once.
    """

    def __init__(self, spark: SparkSession, paths: DeliveryPaths):
        exports = Exports(materialize(_read_leading_lines(spark, paths)), "delivery")
        self._header_problems = materialize(_header_problems(exports, paths))
        self._refused = _collect_delivery_names(self._header_problems)
        valid_deliveries = [
            sources for name, sources in paths.items() if name not in self._refused
        ]

        def parse_source(dialect: Dialect) -> DataFrame:
            source_paths = {
                path
                for sources in valid_deliveries
                for path in sources.get(dialect.source, ())
            }
            lines_df = count_within_blocks(
                scan_text(spark.read, sorted(source_paths)), _BLOCK_START_COLUMN
            ).selectExpr(
                "*",
                f"{literal(dialect.source)} AS source",
                "line_text = '' AS is_blank",
            )
            return exports.read_fields(lines_df, dialect)

        parsed_df = union_all(
            run_concurrently(spark, *(partial(parse_source, d) for d in DIALECTS))
        )
        lines_df = _add_line_numbers(materialize(parsed_df), ["delivery", "file_path"])
        self._data = lines_df.filter(f"line_no > {HEADER_LINE} AND NOT is_blank").drop(
            "is_blank"
        )
        self._broken = _collect_delivery_names(self._data.filter("reason IS NOT NULL"))

    def records(self, delivery_name: str, dialect: Dialect) -> DataFrame:
        """Return one source's typed rows, with their ``file_no``, ``file_path`` and ``line_no``.

        Raises ``CheckFailedError`` if the delivery is missing a source, or if any of its files has
        an invalid header or a malformed line.
        """
        delivery_filter = f"delivery = {literal(delivery_name)}"
        lines_df = self._data.filter(delivery_filter).selectExpr(
            "*", f"{FILE_NO} AS file_no"
        )
        if delivery_name in self._refused:
            enforce("bad_header", self._header_problems.filter(delivery_filter))
        if delivery_name in self._broken:
            enforce("malformed", find_malformed_lines(lines_df))
        value_columns = [*dialect.columns, *["series"] * dialect.has_year_columns]
        source_df = lines_df.filter(f"source = {literal(dialect.source)}")
        return source_df.select("file_no", "file_path", "line_no", *value_columns)


def scan_csv(spark: SparkSession, path: str, dialect: Dialect) -> DataFrame:
    """Read typed records from one source's file or directory, validating them like a delivery."""
    deliveries = Deliveries(spark, {path: {dialect.source: [Folder(spark, path).uri]}})
    return deliveries.records(path, dialect)


def _read_leading_lines(spark: SparkSession, paths: DeliveryPaths) -> DataFrame:
    """Read the leading lines of each file's first split, tagged with its delivery and source."""
    path_entries = [
        (name, source, path)
        for name, sources in paths.items()
        for source, source_paths in sources.items()
        for path in source_paths
    ]
    entries_sql = ", ".join(f"struct({literals(entry)})" for entry in path_entries)
    entries_sql = f"CAST(array({entries_sql}) AS array<struct<delivery string, source string, path string>>)"

    def normalize_path(path_expr: str) -> str:
        return rf"regexp_replace({path_expr}, r'\A[a-z0-9]+:/*', '') || '/'"

    file_path_expr = normalize_path("url_decode(replace(file_path, '+', '%2B'))")
    matches_expr = f"filter({entries_sql}, owner -> startswith({file_path_expr}, {normalize_path('owner.path')}))"
    text_df = scan_text(spark.read, sorted({path for _, _, path in path_entries}))
    first_splits_df = count_within_blocks(text_df, _BLOCK_START_COLUMN).filter(
        f"first_line = 1 AND {_BLOCK_START_COLUMN} = 0"
    )
    return (
        top_k(first_splits_df, ["_count"], _MAX_HEADER_LINE, by=["file_path"])
        .selectExpr("*", f"inline({matches_expr})")
        .selectExpr("delivery", "source", "file_path", "rank AS line_no", "line_text")
    )


def _header_problems(exports: Exports, paths: DeliveryPaths) -> DataFrame:
    expected_sources_sql = ", ".join(
        f"({literals([name, source])})" for name in paths for source in paths[name]
    )
    missing_sources_df = (
        exports.lines.sparkSession.sql(
            f"VALUES {expected_sources_sql} AS wanted(delivery, source)"
        )
        .join(exports.lines, ["delivery", "source"], "left_anti")
        .selectExpr("*", "'missing_file' AS problem")
    )
    return union_all(
        [
            exports.files().selectExpr(*exports.file_key, "inline(problems)"),
            missing_sources_df,
        ]
    )


def _collect_delivery_names(violations_df: DataFrame) -> set[str]:
    return set(violations_df.selectExpr("collect_set(delivery)").first()[0])


def restore_files(
    lines: DataFrame, folder: str, lines_per_piece: int = LINES_PER_CHUNK
) -> None:
    """Restore archived lines as files partitioned by ``snapshot_date``, ``source`` and ``file_no``.

    Each chunk is written by a single task. Lines missing from the archive are written as blank
    lines to preserve line numbers.
    """
    if lines_per_piece < _MAX_HEADER_LINE:
        raise ValueError(
            f"the first piece must hold the header, so at least {_MAX_HEADER_LINE} lines"
        )
    chunk_key = ["snapshot_date", "source", "file_no", "first_line"]
    first_line_expr = (
        f"(line_no - 1) div {lines_per_piece} * {lines_per_piece} + 1 AS first_line"
    )
    prev_line_no_expr = (
        f"lag(line_no) OVER (PARTITION BY {', '.join(chunk_key)} ORDER BY line_no)"
    )
    gap_size_expr = f"int(line_no - coalesce({prev_line_no_expr} + 1, first_line))"
    (
        lines.filter(f"line_no > 0 AND {HEADER_LINE} > 0")
        .selectExpr("*", first_line_expr)
        .selectExpr(
            *chunk_key,
            "line_no",
            rf"repeat('\r\n', {gap_size_expr}) || line_text AS line_text",
        )
        .sortWithinPartitions(*chunk_key, "line_no")
        .drop("line_no")
        .write.partitionBy(*chunk_key)
        .text(folder, lineSep="\r\n")
    )
