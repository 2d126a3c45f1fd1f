import csv
import io
import random
from datetime import date

import pytest

from marketpanel.plans import deliveries
from marketpanel.sources import csv_files, exports, tables
from marketpanel.streaming import landing
from marketpanel.streaming.replay import replay_observation_files
from tests.odd_tables import SCHEMAS
from tests.support import assert_rows, create_df, collect_sorted_rows, settings
from tests.worked_example import FILES


def test_line_numbers_are_correct_across_input_splits(spark, tmp_path):
    lines = [
        "x" * (line_no * 37 % 90) if line_no % 5 else "" for line_no in range(1, 2001)
    ]
    lines[700] = "y" * 10_000
    (tmp_path / "codes-12.csv").write_bytes(
        "".join(f"{text}\r\n" for text in lines).encode()
    )
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "3000"}):
        paths = csv_files.find_sources(spark, str(tmp_path))["codes"]
        lines_df = csv_files.number_lines(csv_files.scan_text(spark.read, paths))
    assert collect_sorted_rows(
        lines_df.selectExpr(csv_files.FILE_NO, "line_no", "line_text")
    ) == [(12, line_no, text) for line_no, text in enumerate(lines, start=1)]


def test_csv_writer_output_round_trips(spark, tmp_path):
    rng = random.Random(4)
    rows = [
        ["".join(rng.choices('a ,;"\\\té ', k=rng.randrange(5))) for _ in range(4)]
        for _ in range(500)
    ]
    rows.append(['"",' * 300_000, "NA", "null", "x"])
    buffer = io.StringIO()
    csv.writer(buffer).writerows([list(exports.OVERRIDES.columns), *rows])
    (tmp_path / "rules.csv").write_bytes(buffer.getvalue().encode())
    parsed_df = csv_files.scan_csv(spark, f"{tmp_path}/rules.csv", exports.OVERRIDES)
    assert_rows(
        parsed_df.select(*exports.OVERRIDES.columns),
        [[field or None for field in row] for row in rows],
    )


def test_chunked_restore_preserves_records_and_order(spark, sample_dir, tmp_path):
    archive_df = tables.read_source(spark, str(sample_dir), tables.EXPORT_LINES)
    archive_df = archive_df.filter(
        "source = 'population' AND snapshot_date = DATE '2021-07-01'"
    )
    csv_files.restore_files(archive_df, f"{tmp_path}/files", lines_per_piece=7)
    assert len(list(tmp_path.rglob("part-*"))) > 10

    columns = ["file_no", "line_no", "country_name", "country_code", "series"]
    restored_df = csv_files.scan_csv(spark, f"{tmp_path}/files", exports.POPULATION)
    original_df = exports.records(exports.Exports(archive_df).parse(exports.POPULATION))
    assert collect_sorted_rows(restored_df.select(columns)) == collect_sorted_rows(
        original_df.select(columns)
    )


@pytest.fixture(scope="module")
def long_archive(spark):
    """Build the worked example with 25,000 observation lines, one malformed and two missing."""
    header, data_line = FILES["observations"][:2]
    lines_by_source = FILES | {
        "observations": [header, *[data_line] * 23_454, 'bro"ken', *[data_line] * 1_544]
    }
    rows = [
        (date(2025, 7, 1), source, 4, line_no, text)
        for source, lines in lines_by_source.items()
        for line_no, text in enumerate(lines, start=1)
        if line_no not in (10_000, 20_001)
    ]
    return create_df(spark, SCHEMAS[tables.EXPORT_LINES], rows)


def test_rebuild_reports_original_line_number_in_later_chunk(
    spark, long_archive, tmp_path
):
    (run,) = deliveries.replay_archive(
        long_archive, str(tmp_path), lines_per_piece=10_000
    )
    findings_df = spark.read.parquet(run.findings).select(
        "source", "file_no", "line_no", "reason"
    )
    assert collect_sorted_rows(findings_df) == [("observations", 4, 23_456, "quoting")]


def test_chunked_file_is_staged_as_single_file(long_archive, warehouse):
    replay_observation_files(long_archive, warehouse, lines_per_piece=10_000)
    staged_df = warehouse.read(landing.STAGED_OBSERVATIONS)
    assert staged_df.count() == staged_df.select("line_no").distinct().count() == 24_996
    quarantined_df = warehouse.read(landing.STAGED_OBSERVATIONS.rejects)
    assert collect_sorted_rows(quarantined_df.select("file_no", "line_no")) == [
        (4, 23_456)
    ]
    assert warehouse.read(landing.LANDED_FILES).count() == 1
