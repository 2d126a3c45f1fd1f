from marketpanel.llm.__main__ import main
from tests.llm.corpus import table, collect_sorted_tuples


def test_cli_runs_named_job_and_writes_output(spark, tmp_path):
    table(spark, [(1, "same"), (2, "same")]).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    main(["exact_duplicates", "--tables", str(tmp_path), "--output", f"{tmp_path}/out"])
    output_df = spark.read.parquet(f"{tmp_path}/out")
    assert collect_sorted_tuples(output_df.select("doc_id", "kept")) == [
        (1, False),
        (2, True),
    ]
