import random

import numpy as np
from tokenizers import Tokenizer

import corpus_pipeline
from marketpanel.llm import queries
from tests.llm.corpus import make_random_text, table

CORPUS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, row_hash string"


def write_corpus(spark, data_dir, rows, labels) -> str:
    table(spark, rows, CORPUS_SCHEMA).write.parquet(f"{data_dir}/documents.parquet")
    table(spark, labels, "doc_id long, toxic int").write.parquet(
        f"{data_dir}/labels.parquet"
    )
    return str(data_dir)


def test_each_stage_processes_previous_stage_output(spark, tmp_path, tokenizer_dir):
    rng = random.Random(0)
    labels = [(doc_id, int(doc_id % 4 == 0)) for doc_id in range(200)]
    # "grobnik" is a synthetic insult used to mark toxic documents.
    texts = {
        doc_id: make_random_text(rng, 12) + " grobnik" * toxic
        for doc_id, toxic in labels
    }
    exact_duplicate = make_random_text(rng, 80)
    near_duplicate = make_random_text(rng, 200)
    passage = make_random_text(rng, 60)
    expected = {doc_id: texts[doc_id] for doc_id, toxic in labels if not toxic}
    expected |= {202: exact_duplicate, 203: near_duplicate, 205: f"({passage})"}
    expected |= {206: "1 2 3 4 5 6 7 8 9 []", 208: ""}
    texts |= {
        200: f"grobnik {passage}",
        201: exact_duplicate,
        202: exact_duplicate,
        203: near_duplicate,
        204: f"{near_duplicate} x",
    }
    texts |= {
        205: f"({passage})",
        206: f"1 2 3 4 5 6 7 8 9 [{passage[:200]}]",
        207: "",
        208: None,
    }

    packed_df = corpus_pipeline.run(
        spark, write_corpus(spark, tmp_path, [*texts.items()] * 2, labels)
    )
    tokens_by_doc = {}
    for chunk in packed_df.orderBy("start").collect():
        tokens_by_doc.setdefault(chunk.doc_id, []).extend(
            np.frombuffer(chunk.ids, "<u4").tolist()
        )
    tokenizer = Tokenizer.from_file(str(tokenizer_dir / queries.BYTE_PAIR_TOKENIZER))
    assert {
        doc_id: tokenizer.decode(tokens[:-1])
        for doc_id, tokens in tokens_by_doc.items()
    } == expected


def test_empty_corpus_preserves_schema_between_stages(spark, tmp_path):
    data_dir = write_corpus(spark, tmp_path, [], [])
    docs_df = input_df = spark.read.parquet(f"{data_dir}/documents.parquet")
    for _, stage in corpus_pipeline.STAGES:
        assert docs_df.dtypes == input_df.dtypes
        docs_df = stage(spark, docs_df, data_dir)
    assert docs_df.isEmpty()
