"""BM25 over hashed terms: corpus-wide statistics and a per-shard inverted index."""

from dataclasses import dataclass
from functools import cached_property
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketpanel.llm.arrays import (
    lengths_to_offsets,
    hash_words,
    concat_ranges,
    runs,
    build_translation_table,
)
from marketpanel.llm.tasks import Batches, text_slices

K1 = 1.2
B = 0.75

# Words are hashed to a fixed number of terms, so the statistics do not grow with the corpus.
TERM_BITS = 21
TERMS = 1 << TERM_BITS

_WORD_TRANSLATION_TABLE = build_translation_table(
    bytes(code for code in range(128) if not chr(code).isalnum())
)
_DENSE_TERM_FRACTION = 1 / 32


class Postings(NamedTuple):
    """Term frequencies, one per distinct (text, term) pair, sorted by text and term."""

    text: np.ndarray
    term: np.ndarray
    frequency: np.ndarray

    @classmethod
    def of(cls, texts: list[bytes]) -> "Postings":
        hashes, offsets = hash_words(texts, _WORD_TRANSLATION_TABLE)
        keys = np.arange(len(texts)).repeat(np.diff(offsets)) << TERM_BITS
        keys |= (hashes >> 64 - TERM_BITS).view(np.int64)
        keys.sort()
        starts, frequency = runs(keys)
        return cls(keys[starts] >> TERM_BITS, keys[starts] & (TERMS - 1), frequency)


@dataclass(frozen=True)
class CorpusStatistics:
    """Per-term document frequencies and corpus size totals."""

    document_frequency: np.ndarray
    documents: int
    words: int
    text_bytes: int

    @classmethod
    def gather(cls, df: DataFrame) -> "CorpusStatistics":
        """Compute corpus statistics from the binary ``text`` column."""
        totals = (
            df.select("text")
            .mapInArrow(_count_terms, "counter int, n long")
            .groupBy("counter")
            .agg(F.sum("n").alias("n"))
            .toArrow()
        )
        counters = np.zeros(TERMS + 3, np.int64)
        counters[totals["counter"].to_numpy()] = totals["n"].to_numpy()
        return cls(counters[:TERMS], *counters[TERMS:].tolist())

    @cached_property
    def idf(self) -> np.ndarray:
        doc_freq = self.document_frequency
        return np.log1p((self.documents - doc_freq + 0.5) / (doc_freq + 0.5)).astype(
            np.float32
        )

    def impacts(self, postings: Postings) -> np.ndarray:
        """Return each posting's BM25 score contribution for a query containing its term."""
        doc_lengths = np.bincount(postings.text, postings.frequency)
        length_norm = K1 * (
            1 - B + B * doc_lengths * self.documents / max(self.words, 1)
        )
        term_freq = postings.frequency.astype(np.float32)
        saturation = (
            term_freq
            * (K1 + 1)
            / (term_freq + length_norm.astype(np.float32)[postings.text])
        )
        return self.idf[postings.term] * saturation


class ShardIndex:
    """Inverted index that scores a shard's documents using any one of them as the query.

    Postings of frequent terms are stored as dense rows, which are faster to sum than sparse
    posting lists.
    """

    def __init__(self, texts: pa.Array, statistics: CorpusStatistics):
        self.size = len(texts)
        chunks = []
        for row_slice, values in text_slices(texts):
            postings = Postings.of(values)
            chunks.append(
                (
                    postings.text + row_slice.start,
                    postings.term,
                    statistics.impacts(postings),
                )
            )
        doc_ids, terms, impacts = map(np.concatenate, zip(*chunks))

        sorted_keys = np.sort(terms << 32 | np.arange(len(terms)))
        order = sorted_keys & 0xFFFFFFFF
        self._starts, self._counts = runs(sorted_keys >> 32)
        self._texts = doc_ids[order]
        self._impacts = impacts[order]
        list_ids = np.empty_like(order)
        list_ids[order] = np.arange(len(self._starts)).repeat(self._counts)

        is_frequent = self._counts > max(1, self.size * _DENSE_TERM_FRACTION)
        is_dense = is_frequent[list_ids]
        self._dense_terms = (np.cumsum(is_frequent) - 1)[list_ids[is_dense]]
        self._dense = np.zeros((is_frequent.sum(), self.size), np.float32)
        self._dense[self._dense_terms, doc_ids[is_dense]] = impacts[is_dense]
        self._dense_bounds = lengths_to_offsets(
            np.bincount(doc_ids[is_dense], minlength=self.size)
        )
        self._listed_terms = list_ids[~is_dense]
        self._listed_bounds = lengths_to_offsets(
            np.bincount(doc_ids[~is_dense], minlength=self.size)
        )

    def scores(self, query: int) -> np.ndarray:
        """Return each document's BM25 score for the distinct terms of document number ``query``."""
        dense_rows = self._dense_terms[
            self._dense_bounds[query] : self._dense_bounds[query + 1]
        ]
        list_ids = self._listed_terms[
            self._listed_bounds[query] : self._listed_bounds[query + 1]
        ]
        postings = concat_ranges(self._starts[list_ids], self._counts[list_ids])
        sparse_scores = np.bincount(
            self._texts[postings], self._impacts[postings], self.size
        )
        return sparse_scores + self._dense[dense_rows].sum(axis=0)


def _count_terms(batches: Batches) -> Batches:
    """Yield a partition's document frequencies, followed by its document, word and byte counts."""
    counters = np.zeros(TERMS + 3, np.int64)
    for batch in batches:
        for _, texts in text_slices(batch["text"]):
            postings = Postings.of(texts)
            np.add.at(counters, postings.term, 1)
            counters[TERMS:] += (
                len(texts),
                postings.frequency.sum(),
                sum(map(len, texts)),
            )
    nonzero = np.flatnonzero(counters)
    yield pa.record_batch({"counter": nonzero.astype(np.int32), "n": counters[nonzero]})
