"""Validate query results on the sample tables against independent reference results."""

import hashlib
import html
import re
import zlib

import duckdb
import numpy as np
import pandas as pd
import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from marketpanel.llm import queries
from tests.llm import test_near_dedup, test_substring_dedup
from tests.llm.corpus import collect_sorted_tuples


@pytest.fixture(scope="module")
def read(sample_dir):
    return lambda table_name: pd.read_parquet(sample_dir / f"{table_name}.parquet")


@pytest.fixture(scope="module")
def texts(read) -> dict[int, str]:
    return dict(read("documents")[["doc_id", "text"]].values)


def test_packed_chunk_checksums_match_token_ids(
    spark, sample_dir, texts, tokenizer_dir
):
    tokenizer = Tokenizer.from_file(str(tokenizer_dir / queries.BYTE_PAIR_TOKENIZER))
    tokens_by_doc = {
        doc_id: [*tokenizer.encode(text, add_special_tokens=False).ids, 1]
        for doc_id, text in texts.items()
    }
    chunks = queries.packed_pieces(spark, str(sample_dir)).collect()
    for chunk in chunks:
        expected_ids = tokens_by_doc[chunk.doc_id][
            chunk.start : chunk.start + chunk.length
        ]
        assert chunk.ids_crc32 == zlib.crc32(np.array(expected_ids, "<u4").tobytes())
    total_tokens = sum(chunk.length for chunk in chunks)
    assert total_tokens == sum(map(len, tokens_by_doc.values()))
    assert total_tokens > 0.995 * 2048 * len({chunk.sequence_id for chunk in chunks})


def test_toxicity_recall_and_false_positive_rate_on_holdout_set(spark, data_root):
    scores = queries.toxicity_scores(spark, str(data_root / "sf0.1")).toPandas()
    assert [*scores.held_out] == [
        zlib.crc32(str(doc_id).encode()) % 3 == 1 for doc_id in scores.doc_id
    ]
    holdout = scores[scores.held_out].merge(
        pd.read_parquet(data_root / "sf0.1" / "labels.parquet")
    )
    positive_rates = holdout.groupby("toxic").predicted.mean()
    assert positive_rates[1] >= 0.8 and positive_rates[0] <= 0.01


def test_repeated_passages_match_brute_force(spark, sample_dir, texts):
    expected = [
        (
            doc_id,
            len(texts[doc_id].encode()),
            sum(size for _, size in removed_spans),
            len(removed_spans),
            hashlib.sha256(kept_bytes),
        )
        for doc_id, kept_bytes, removed_spans in test_substring_dedup.brute_force_substring_dedup(
            texts.items(), 100
        )
    ]
    actual = sorted(queries.repeated_passages(spark, str(sample_dir)).collect())
    assert actual == [(*fields, digest.hexdigest()) for *fields, digest in expected]


def test_detects_stated_licenses_without_false_positives(spark, sample_dir, texts):
    license_markers = {
        "MIT": "MIT License",
        "Apache-2.0": "Apache License",
        "GPL-3.0": "GNU General",
        "CC-BY-NC-4.0": "CC BY-NC",
        "LicenseRef-All-Rights-Reserved": "All rights reserved",
    }
    for row in queries.stated_licenses(spark, str(sample_dir)).collect():
        text = texts[row.doc_id]
        assert {*row.licenses} == {
            license_id
            for license_id, marker in license_markers.items()
            if marker in text
        }


def test_token_ids_match_sentencepiece(spark, sample_dir, texts, tokenizer_dir):
    processor = SentencePieceProcessor(
        model_file=str(tokenizer_dir / queries.PIECE_MODEL)
    )
    rows = queries.sentence_piece_ids(spark, str(sample_dir)).collect()
    assert {row.doc_id: row.ids for row in rows} == {
        doc_id: processor.encode(text) for doc_id, text in texts.items()
    }
    assert all(row.round_trip for row in rows)


def test_nearest_neighbour_recall(spark, data_root):
    embeddings = pd.read_parquet(data_root / "sf0.1" / "embeddings.parquet")
    vec_ids = embeddings.vec_id.to_numpy()
    vectors = np.stack(embeddings.embedding).astype(float)
    dot_products = vectors @ vectors.T - 1e9 * np.eye(len(vec_ids))
    nearest_ids = vec_ids[np.argsort(-dot_products, axis=1)[:, :20]]
    exact_pairs = {
        (query_id, vec_id)
        for query_id, row in zip(vec_ids, nearest_ids)
        if query_id % 20 == 0
        for vec_id in row
    }
    result_df = queries.nearest_neighbours(spark, str(data_root / "sf0.1")).select(
        "query_id", "vec_id"
    )
    assert len(exact_pairs & set(collect_sorted_tuples(result_df))) >= 0.99 * len(
        exact_pairs
    )


def test_page_texts_match_article_blocks(spark, sample_dir, read):
    def extract_article_text(page_html: str) -> str:
        blocks = re.split(
            "</?(?:p|h1)>", re.search("(?s)<article>(.*)</article>", page_html)[1]
        )
        words_per_block = (
            html.unescape(re.sub("<br?>", " ", block)).split() for block in blocks
        )
        return "\n\n".join(" ".join(words) for words in words_per_block if words)

    expected = {
        page.page_id: extract_article_text(page.html)
        for page in read("pages").itertuples()
    }
    result_df = queries.page_texts(spark, str(sample_dir)).select("page_id", "text")
    assert dict(result_df.collect()) == expected


def test_exact_duplicates_match_reference_sql(spark, sample_dir, read):
    connection = duckdb.connect().register("documents", read("documents"))
    expected = sorted(connection.sql(queries.EXACT_DUPLICATES_SQL).fetchall(), key=repr)
    assert (
        collect_sorted_tuples(queries.exact_duplicates(spark, str(sample_dir)))
        == expected
    )


def test_near_duplicates_match_brute_force(spark, data_root):
    rows = pd.read_parquet(data_root / "sf0.001" / "documents.parquet")[
        ["doc_id", "text"]
    ].values
    result_df = queries.near_duplicates(spark, str(data_root / "sf0.001"))
    assert collect_sorted_tuples(result_df) == test_near_dedup.brute_force_near_dedup(
        rows
    )
