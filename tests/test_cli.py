import re
import shutil
from pathlib import Path

import pytest

from marketpanel import cli, model
from marketpanel.queries import names
from marketpanel.queries.catalog import discover_jobs
from marketpanel.sources.database import Database, new_embedded_url
from marketpanel.streaming.revisions import CURRENT_VALUES
from tests.support import assert_matches_specification
from tests.worked_example import write_delivery


@pytest.fixture
def command(warehouse):
    return lambda *args: cli.main([*map(str, args), "--warehouse", warehouse.root.uri])


def test_every_job_is_documented():
    jobs_doc = (Path(__file__).parents[1] / "docs" / "jobs.md").read_text("utf-8")
    assert re.findall(r"^\| `(\w+)`", jobs_doc, re.MULTILINE) == list(discover_jobs())


def test_list_prints_every_job(capsys):
    assert cli.main(["list"]) == 0
    assert set(discover_jobs()) <= set(capsys.readouterr().out.split())


def test_stages_run_individually_and_produce_ranking(
    spark, command, odd_dir, tmp_path, capsys
):
    assert command("marts") == 1
    assert "has not been created" in capsys.readouterr().err
    assert (
        command("schema")
        == command("load", "--tables", odd_dir)
        == command("marts")
        == 0
    )

    assert command("rank", "--output", tmp_path / "shortlist") == 0
    assert_matches_specification(
        spark.read.parquet(f"{tmp_path}/shortlist"), odd_dir, "rank_markets"
    )

    capsys.readouterr()
    query = "SELECT min(year) FROM marts.global_trend WHERE year > :since"
    assert command("sql", query, "--parameters", '{"since": 1993}') == 0
    assert "1995" in capsys.readouterr().out

    database = Database(spark, new_embedded_url(spark))
    assert command("copy", "marts", database.url) == 0
    copied_df = database.query("SELECT * FROM per_capita_growth")
    assert_matches_specification(copied_df, odd_dir, "per_capita_growth")


def test_strict_runs_fail_and_publish_nothing(
    spark, command, warehouse, odd_dir, tmp_path, capsys
):
    assert (
        command("ingest", "--files", write_delivery(tmp_path / "files", codes=None))
        == 1
    )
    assert "bad_header" in capsys.readouterr().err
    assert command("rebuild", "--tables", odd_dir, "--strict") == 1
    findings_path = (
        capsys.readouterr().err.rpartition("all findings are in ")[2].strip()
    )
    unresolved_df = spark.read.parquet(findings_path).select(
        *names.UNRESOLVED_NAME_COLUMNS
    )
    assert_matches_specification(unresolved_df, odd_dir, "unresolved_names_gate")
    assert warehouse.read(model.DIM_COUNTRY).isEmpty()


def test_watch_processes_existing_landing_files(command, warehouse, odd_dir, tmp_path):
    (tmp_path / "landing").mkdir()
    shutil.copy(odd_dir / "coffee_revisions.parquet", tmp_path / "landing")
    assert command("watch", "latest_values", "--landing", tmp_path / "landing") == 0
    assert_matches_specification(
        warehouse.read(CURRENT_VALUES), odd_dir, "stream_latest_values"
    )
