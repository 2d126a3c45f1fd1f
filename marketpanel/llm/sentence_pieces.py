"""SentencePiece encoding and decoding of a corpus.

Normalised texts are cut into *words* wherever no piece could span the cut. Each distinct word of
the corpus is segmented once, on the relational lattice of ``piece_lattice``, and the resulting
lexicon is brought back to the texts in two ways. A bounded number of the most frequent words are
broadcast, which takes every hot key out of the shuffle. The remaining words are joined.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import pairwise
from pathlib import Path

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketpanel.functions.sql import identifier
from marketpanel.llm.arrays import (
    lengths_to_offsets,
    hash_spans,
    list_array,
    concat_ranges,
)
from marketpanel.llm.piece_lattice import PieceModel, model_for, segment_words
from marketpanel.llm.tasks import (
    Batches,
    arrow_udf_column,
    documents,
    ship_package,
    materialize,
    text_slices,
)

BROADCAST_WORDS = 1 << 18

# The recursion copies its state at every step, so longer words go to the model's own encoder.
LATTICE_CHARACTERS = 128

_WORDS_PER_TASK = 20_000
_ROW_KEY = ["id_or_zero", "row_hash"]


@dataclass(frozen=True)
class _Words:
    """The words of some texts, as consecutive spans of ``data``."""

    data: bytes
    cuts: np.ndarray
    text_bounds: np.ndarray

    @classmethod
    def of(cls, texts: list[bytes], model: PieceModel) -> "_Words":
        texts = [model.normalize(text) for text in texts]
        data = b"".join(texts)
        bounds = lengths_to_offsets([len(text) for text in texts])
        cut = model.separable.take(
            np.ndarray(len(data) + 1, "<u2", b" %b " % data, strides=(1,))
        )
        cut[bounds] = True
        cuts = np.flatnonzero(cut)
        return cls(data, cuts, np.searchsorted(cuts, bounds))

    def strings(self) -> pa.Array:
        buffers = [
            None,
            pa.py_buffer(self.cuts.astype(np.int32)),
            pa.py_buffer(self.data),
        ]
        return pa.Array.from_buffers(pa.string(), len(self.cuts) - 1, buffers)

    def hashes(self) -> np.ndarray:
        return hash_spans(self.data, self.cuts[:-1], np.diff(self.cuts))


@dataclass(frozen=True)
class _FrequentWords:
    """The ids of the most frequent words, under the words' 64-bit hashes."""

    index: pd.Index
    bounds: np.ndarray
    ids: np.ndarray

    @classmethod
    def of(cls, lexicon: DataFrame, limit: int) -> "_FrequentWords":
        lexicon = lexicon.where(f"length(word) <= {LATTICE_CHARACTERS}")
        lexicon = lexicon.withColumn("level", F.floor(8 * F.log2("n")))
        levels = []
        for level, count in sorted(
            lexicon.groupBy("level").count().collect(), reverse=True
        ):
            if (limit := limit - count) >= 0:
                levels.append(level)
        found = (
            lexicon.where(F.col("level").isin(levels)).select("word", "ids").toArrow()
        )
        words = found["word"].cast(pa.binary()).to_pylist()
        ids = found["ids"].combine_chunks()
        cuts = lengths_to_offsets([len(word) for word in words])
        hashes = hash_spans(b"".join(words), cuts[:-1], np.diff(cuts))
        return cls(
            pd.Index(hashes),
            lengths_to_offsets(ids.value_lengths()),
            ids.flatten().to_numpy(),
        )


def encode_pieces(
    docs: DataFrame,
    model_path: str,
    id_col: str = "doc_id",
    text_col: str = "text",
    broadcast_words: int = BROADCAST_WORDS,
    verify: bool = False,
) -> DataFrame:
    """Replace every row's text by the ``ids`` that the SentencePiece model gives it.

    With ``verify``, the ids are decoded again and ``round_trip`` says whether that gives the text.

    Other columns are kept, unless they have those names. A null or empty text has no ids. Null ids
    and repeated rows are encoded like any other, and an empty table gives no rows. Only the
    submitting machine needs the file ``model_path``. ``broadcast_words`` does not affect the
    result.
    """
    model = docs.sparkSession.sparkContext.broadcast(Path(model_path).read_bytes())
    rows = documents(docs, id_col, text_col).selectExpr(
        "*", "coalesce(doc_id, 0) AS id_or_zero"
    )
    lexicon = _build_lexicon(rows, model)
    frequent = docs.sparkSession.sparkContext.broadcast(
        _FrequentWords.of(lexicon, broadcast_words)
    )
    rare = materialize(
        rows.select(*_ROW_KEY, "text")
        .mapInArrow(
            partial(_find_rare_words, model, frequent),
            "id_or_zero long, row_hash long, position int, word string",
        )
        .join(lexicon, "word")
        .groupBy(*_ROW_KEY)
        .agg(F.expr("sort_array(collect_set(struct(position, ids))).ids AS rare"))
    )
    others = (f"original.{identifier(name)}" for name in docs.drop(text_col).columns)
    # Texts cross the shuffle compressed, which about halves it.
    packed = rows.select(
        *_ROW_KEY,
        F.struct(*others).alias("others"),
        arrow_udf_column(_compress, "binary", "text").alias("packed"),
    )
    assemble = partial(_assemble_ids, model, frequent, verify)
    encoded = arrow_udf_column(
        assemble, "ids array<int>, round_trip boolean", "packed", "rare"
    )
    result = F.col("others")
    for name in ("ids", "round_trip") if verify else ("ids",):
        result = result.withField(name, F.col("encoded")[name])
    return (
        packed.join(rare, _ROW_KEY, "left")
        .withColumn("encoded", encoded)
        .select(result.alias("result"))
        .select("result.*")
    )


def decode_pieces(
    encoded: DataFrame, model_path: str, ids_col: str = "ids", text_col: str = "text"
) -> DataFrame:
    """Add, or replace, the text that each row's ids stand for.

    A null or empty list gives an empty text. Null and control ids stand for nothing, and bytes that
    form no character for U+FFFD. An id outside the vocabulary counts as the unknown piece.
    """
    ship_package(encoded.sparkSession)
    model = encoded.sparkSession.sparkContext.broadcast(Path(model_path).read_bytes())
    return encoded.withColumn(
        text_col, arrow_udf_column(partial(_decode, model), "string", ids_col)
    )


def _build_lexicon(rows: DataFrame, model: Broadcast) -> DataFrame:
    """Every distinct ``word`` with its number of occurrences ``n`` and its ``ids``."""
    words = materialize(
        rows.select("text")
        .mapInArrow(partial(_count_words, model), "word string, n long")
        .groupBy("word")
        .agg(F.sum("n").alias("n"))
    )

    def directly(long_words: pa.Array) -> pa.Array:
        encode = model_for(model.value).verbatim.encode
        return pa.array(
            [encode(word.as_py()) for word in long_words], pa.list_(pa.int32())
        )

    fits = F.length("word") <= LATTICE_CHARACTERS
    tasks = max(
        words.count() // _WORDS_PER_TASK,
        rows.sparkSession.sparkContext.defaultParallelism,
    )
    short = segment_words(
        words.where(fits).repartition(tasks, "word"), model_for(model.value)
    )
    long = words.where(~fits).withColumn(
        "ids", arrow_udf_column(directly, "array<int>", "word")
    )
    return materialize(short.unionByName(long))


def _split_words(texts: pa.Array, model: Broadcast) -> Iterator[tuple[slice, _Words]]:
    for rows, values in text_slices(texts):
        yield rows, _Words.of(values, model_for(model.value))


def _count_words(model: Broadcast, batches: Batches) -> Batches:
    for batch in batches:
        words = pa.chunked_array(
            [words.strings() for _, words in _split_words(batch["text"], model)]
        )
        yield pa.record_batch(words.value_counts().flatten(), ["word", "n"])


def _find_rare_words(
    model: Broadcast, frequent: Broadcast, batches: Batches
) -> Batches:
    for batch in batches:
        for rows, words in _split_words(batch["text"], model):
            rare = np.flatnonzero(frequent.value.index.get_indexer(words.hashes()) < 0)
            owners = np.searchsorted(words.text_bounds, rare, side="right") - 1
            position = (np.arange(len(rare)) - np.searchsorted(owners, owners)).astype(
                np.int32
            )
            keys = {name: batch[name][rows].take(owners) for name in _ROW_KEY}
            listed = words.strings().take(rare)
            yield pa.record_batch({**keys, "position": position, "word": listed})


def _compress(texts: pa.Array) -> pa.Array:
    compress = zstandard.ZstdCompressor().compress
    return pa.array(
        (compress(text.as_py()) for text in texts), pa.binary(), size=len(texts)
    )


def _assemble_ids(
    model: Broadcast, shared: Broadcast, verify: bool, packed: pa.Array, rare: pa.Array
) -> pa.Array:
    """Each text's ids, given those of its rare words in order."""
    frequent: _FrequentWords = shared.value
    decompress = zstandard.ZstdDecompressor().decompress
    parts = []
    for rows, values in text_slices(packed):
        texts = [decompress(value) for value in values]
        words = _Words.of(texts, model_for(model.value))
        joined = rare[rows].flatten()
        pool = np.concatenate([frequent.ids, joined.flatten().to_numpy()])
        rare_bounds = len(frequent.ids) + lengths_to_offsets(joined.value_lengths())
        bounds = np.append(frequent.bounds[:-1], rare_bounds)
        entries = frequent.index.get_indexer(words.hashes())
        entries[entries < 0] = len(frequent.index) + np.arange(len(joined))
        starts = bounds[entries]
        counts = bounds[entries + 1] - starts
        ids = list_array(
            lengths_to_offsets(counts)[words.text_bounds],
            pool[concat_ranges(starts, counts)],
        )
        same = pa.nulls(len(ids), pa.bool_())
        if verify:
            same = pc.equal(_decode(model, ids), pa.array(texts, pa.binary()))
        parts.append(pa.StructArray.from_arrays([ids, same], ["ids", "round_trip"]))
    return pa.concat_arrays(parts)


def _decode(shared: Broadcast, ids: pa.Array) -> pa.Array:
    model = model_for(shared.value)
    texts = []
    for at in range(0, len(ids), 256):
        lists = ids[at : at + 256]
        given = lists.flatten()
        flat = given.fill_null(0).to_numpy()
        flat = np.where(
            (flat < 0) | (flat >= len(model.surfaces)), model.processor.unk_id(), flat
        )
        absent = (
            given.is_null().to_numpy(zero_copy_only=False) if given.null_count else None
        )
        bounds = lengths_to_offsets(lists.value_lengths().fill_null(0))
        surfaces = model.surfaces.take(pa.array(flat, mask=absent))
        offsets = np.frombuffer(surfaces.buffers()[1], np.int32)
        data = surfaces.buffers()[2]
        for first, last in pairwise(bounds.tolist()):
            text = bytes(data[offsets[first] : offsets[last]])
            while text and offsets[first] == offsets[first + 1]:
                first += 1
            added = text.startswith(b" ") and model.drops_first_space(int(flat[first]))
            texts.append(text[added:].decode(errors="replace"))
    return pa.array(texts, pa.string())
