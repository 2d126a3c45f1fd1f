import math
import random
from collections import Counter, defaultdict
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from marketpanel.llm.bm25 import B, K1, CorpusStatistics, ShardIndex
from marketpanel.llm.byte_pairs import WordCachedEncoder
from marketpanel.llm.packing import assemble_sequences, pack_by_retrieval
from marketpanel.llm.tasks import documents
from tests.llm.corpus import (
    WORDS,
    make_random_text,
    table,
    collect_sorted_tuples,
    make_vocabulary,
    with_clashing_columns,
)

EDGE_CASE_FRAGMENTS = [*" \n\t.,'sZé1\xa0\x85 　世😀\0", "  ", "<|endoftext|>", "word"]


@pytest.fixture(scope="module")
def path(tokenizer_dir) -> str:
    return str(tokenizer_dir / "byte_bpe_50k.json")


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_cached_encoder_matches_tokenizer(tokenizer_dir, name):
    tokenizer_json = (tokenizer_dir / name).read_text("utf-8")
    encoder = WordCachedEncoder(tokenizer_json)
    tokenizer = Tokenizer.from_str(tokenizer_json)

    @settings(max_examples=400, deadline=None)
    @given(
        st.lists(
            st.lists(st.sampled_from(EDGE_CASE_FRAGMENTS)).map("".join) | st.text(),
            min_size=1,
        )
    )
    def assert_encodings_match(texts):
        token_ids, offsets = encoder.encode([text.encode() for text in texts])
        expected = [
            tokenizer.encode(text, add_special_tokens=False).ids for text in texts
        ]
        assert [
            token_ids[start:end].tolist() for start, end in pairwise(offsets)
        ] == expected

    assert_encodings_match()


def test_packs_every_token_once_without_gaps(spark, path):
    rng = random.Random(0)
    texts = [make_random_text(rng, rng.randrange(400)) for _ in range(300)]
    texts += [None, "", "...", make_random_text(rng, 50_000), *["one hot text"] * 200]
    docs_df = with_clashing_columns(table(spark, enumerate(texts)))
    packed_df = pack_by_retrieval(docs_df, path, 1, shard_bytes=100_000)
    chunks = packed_df.collect()

    tokenizer = Tokenizer.from_file(path)
    tokens_by_doc = defaultdict(list)
    sequence_lengths = Counter()
    for chunk in sorted(chunks, key=lambda chunk: chunk.start):
        assert (
            chunk.start == len(tokens_by_doc[chunk.doc_id])
            and 4 * chunk.length == len(chunk.ids) > 0
        )
        tokens_by_doc[chunk.doc_id] += np.frombuffer(chunk.ids, "<u4").tolist()
    for doc_id, text in enumerate(texts):
        assert tokens_by_doc[doc_id] == [
            *tokenizer.encode(text or "", add_special_tokens=False).ids,
            1,
        ]
    for chunk in sorted(chunks, key=lambda chunk: chunk.offset):
        assert chunk.offset == sequence_lengths[chunk.sequence_id]
        assert chunk.doc_tokens == len(tokens_by_doc[chunk.doc_id])
        sequence_lengths[chunk.sequence_id] += chunk.length
    assert max(sequence_lengths.values()) == 2048
    assert sequence_lengths.total() > 0.98 * 2048 * len(sequence_lengths)

    repacked_df = pack_by_retrieval(
        docs_df.repartition(7), path, 1, shard_bytes=100_000
    )
    assert collect_sorted_tuples(repacked_df) == sorted(map(tuple, chunks), key=repr)


def test_packs_same_topic_documents_together(spark, path):
    rng = random.Random(0)
    topics = [make_vocabulary(40, seed) + WORDS[:20] for seed in range(1, 21)]
    rows = [
        (doc_id, make_random_text(rng, 60, topics[doc_id % 20]))
        for doc_id in range(600)
    ]
    packed_df = pack_by_retrieval(table(spark, rows), path, 1).orderBy(
        "sequence_id", "offset"
    )
    topic_order = [
        chunk.doc_id % 20 for chunk in packed_df.filter("start = 0").collect()
    ]
    assert sum(a == b for a, b in pairwise(topic_order)) > 0.8 * len(topic_order)


def test_index_scores_match_bm25_formula(spark):
    rng = random.Random(0)
    rare_words, common_words = WORDS[:400], WORDS[:9]
    texts = [
        f"{make_random_text(rng, rng.randrange(9), rare_words)} {make_random_text(rng, 4, common_words)}"
        for _ in range(150)
    ]
    docs_df = documents(table(spark, enumerate(texts)), "doc_id", "text")
    statistics = CorpusStatistics.gather(docs_df)
    term_freqs = [Counter(text.split()) for text in texts]
    avg_doc_length = sum(tf.total() for tf in term_freqs) / len(term_freqs)

    def score_term(term, tf):
        doc_freq = sum(term in doc_tf for doc_tf in term_freqs)
        idf = math.log(1 + (len(term_freqs) - doc_freq + 0.5) / (doc_freq + 0.5))
        return (
            idf
            * tf[term]
            * (K1 + 1)
            / (tf[term] + K1 * (1 - B + B * tf.total() / avg_doc_length))
        )

    index = ShardIndex(pa.array([text.encode() for text in texts[:100]]), statistics)
    for query_id in range(10):
        expected = [
            sum(score_term(term, tf) for term in term_freqs[query_id])
            for tf in term_freqs[:100]
        ]
        assert index.scores(query_id) == pytest.approx(expected, rel=1e-4)


def test_packs_duplicate_rows_and_null_ids(spark, path):
    packed_df = pack_by_retrieval(
        table(spark, [(1, "a"), (1, "a"), (None, None)]), path, 1
    )
    assert collect_sorted_tuples(packed_df.select("doc_id", "length")) == [
        (1, 2),
        (1, 2),
        (None, 1),
    ]


@pytest.mark.parametrize(("documents_given", "last_length"), [(12, 4), (11, 8)])
def test_pads_sequences_unless_length_is_power_of_two(
    spark, path, documents_given, last_length
):
    docs_df = table(spark, [(doc_id, "") for doc_id in range(documents_given)])
    packed_df = pack_by_retrieval(docs_df, path, 1, sequence_length=8)
    first, last = assemble_sequences(packed_df, 9, 8).orderBy("sequence_id").collect()
    assert np.frombuffer(first.ids, "<u4").tolist() == [1] * 8 and first.offsets == [
        *range(8)
    ]
    assert (
        np.frombuffer(last.ids, "<u4").tolist()
        == ([1] * last.n_tokens + [9] * 8)[:last_length]
    )


def test_empty_table(spark, path):
    assert pack_by_retrieval(table(spark, []), path, 1).isEmpty()
