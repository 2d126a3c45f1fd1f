import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from marketpanel.llm.stages import summarise_stages, run_stages
from tests.llm.corpus import table, collect_sorted_tuples


def write_documents(spark, data_dir, rows) -> str:
    table(spark, rows).write.parquet(f"{data_dir}/documents.parquet")
    return str(data_dir)


def with_text(spark, docs, data_dir):
    return docs.filter("text IS NOT NULL")


def ids_only(spark, docs, data_dir):
    return docs.select("doc_id")


def fails_while_writing(spark, docs, data_dir):
    return docs.withColumn(
        "text", F.expr("if(doc_id = 2, raise_error('stopped here'), text)")
    )


def test_failed_run_resumes_after_last_completed_stage(spark, tmp_path):
    io_dirs = (
        write_documents(spark, tmp_path, [(1, "é"), (2, "b"), (3, None)]),
        f"{tmp_path}/out",
    )
    with pytest.raises(Exception, match="stopped here"):
        run_stages(
            spark, [("first", with_text), ("second", fails_while_writing)], *io_dirs
        )
    results = run_stages(
        spark, [("first", fails_while_writing), ("second", ids_only)], *io_dirs
    )
    stage_metrics = [tuple(row) for row in summarise_stages(results).collect()]
    assert stage_metrics == [
        ("documents", 0, 3, 3),
        ("first", 1, 2, 3),
        ("second", 2, 2, None),
    ]


def test_does_not_reuse_stage_outputs_from_different_corpus(spark, tmp_path):
    stages = [("first", with_text), ("second", ids_only)]
    for doc_id in (1, 2):
        data_dir = write_documents(spark, tmp_path / str(doc_id), [(doc_id, "a")])
        assert collect_sorted_tuples(
            run_stages(spark, stages, data_dir, f"{tmp_path}/out")["second"]
        ) == [(doc_id,)]


def test_cli_prints_stage_summary(spark, tmp_path, monkeypatch, capsys):
    monkeypatch.setattr(corpus_pipeline, "STAGES", [("first", with_text)])
    data_dir = write_documents(spark, tmp_path, [(1, None)])
    corpus_pipeline.main(["--tables", data_dir, "--output", f"{tmp_path}/out"])
    assert "|first|1|0|0|" in capsys.readouterr().out.replace(" ", "")
