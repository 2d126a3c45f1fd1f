"""Viterbi segmentation of words over a SentencePiece lattice, in Spark SQL.

Each word's substrings are joined to the piece table and the matches are collected as lattice edges.
A higher-order ``aggregate`` then runs the Viterbi recursion: it keeps the best incoming edge for
each position and backtracks from the end of the word.

For a unigram model, the best edge maximises the sum of scores. BPE scores are merge priorities, so
summing them would not reproduce the tokenizer's output. Instead, BPE edges are processed in
priority order, and an edge replaces the current best edge at its end position if it is the merge of
that edge and its best predecessor. The best edge at each position is therefore always the last
piece of that prefix, so the path matches the tokenizer exactly.
"""

import math
from collections.abc import Iterator
from functools import cached_property, lru_cache
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

# Protobuf field numbers and model types of the SentencePiece model file.
_TRAINER_SPEC, _MODEL_TYPE = 2, 3
_NORMALISER_SPEC, _CHARACTER_MAP = 3, 2
_UNIGRAM, _BPE = 1, 2
# Appending these fields to a serialized model disables its character map, dummy prefix and
# whitespace trimming.
_NO_NORMALISER = b"\x1a\x06" b"\x12\x00" b"\x18\x00" b"\x20\x00"

# Substrings longer than this are generated only when their prefix matches that of a piece.
_STEM = 3

# An edge merges two parts at ``split``. Single characters have a null rank, so they sort first.
_BPE_RECURSION = """aggregate(
    slice(edges, length(word) + 1, size(edges)),
    slice(edges, 1, length(word)),
    (best, edge) -> IF(
        element_at(best, edge.stop).start = edge.split
            AND element_at(best, edge.split).start = edge.start,
        transform(best, held -> IF(held.stop = edge.stop, edge, held)),
        best))"""
_UNIGRAM_RECURSION = """aggregate(edges, slice(edges, 1, 0), (best, edge) -> aggregate(
    array(edge.score + IF(edge.start = 0, 0F, element_at(best, edge.start).score)),
    best,
    (best, total) -> IF(
        size(best) = edge.stop AND element_at(best, edge.stop).score >= total,
        best,
        array_append(slice(best, 1, edge.stop - 1), named_struct(
            'stop', edge.stop, 'start', edge.start, 'id', edge.id, 'score', total)))))"""


class PieceModel:
    """A trained unigram or BPE SentencePiece model."""

    def __init__(self, serialized: bytes):
        self.processor = model = SentencePieceProcessor(model_proto=serialized)
        self.verbatim = SentencePieceProcessor(model_proto=serialized + _NO_NORMALISER)
        trainer_spec = _parse_model_section(serialized, _TRAINER_SPEC)
        self.is_bpe = trainer_spec.get(_MODEL_TYPE, _UNIGRAM) == _BPE
        if trainer_spec.get(_MODEL_TYPE, _UNIGRAM) not in (_UNIGRAM, _BPE):
            raise ValueError("only unigram and BPE models have a lattice")
        self.first_byte_id = model.piece_to_id("<0x00>")
        if not model.is_byte(self.first_byte_id):
            raise ValueError("the model needs byte fallback, so that no text is lost")
        char_map = _parse_model_section(serialized, _NORMALISER_SPEC).get(
            _CHARACTER_MAP
        )
        self._only_marks_spaces = (
            not char_map and model.normalize(" a  b ") == "▁▁a▁▁b▁"
        )
        self._dropped_spaces: dict[int, bool] = {}
        reserved_checks = (
            model.is_byte,
            model.is_control,
            model.is_unknown,
            model.is_unused,
        )
        self.ids = {
            model.id_to_piece(piece_id): piece_id
            for piece_id in range(model.vocab_size())
            if not any(check(piece_id) for check in reserved_checks)
        }

    def normalize(self, text: bytes) -> bytes:
        """Apply the model's text normalisation, replacing invalid UTF-8 with U+FFFD."""
        decoded = text.decode(errors="replace")
        if text and self._only_marks_spaces:
            return (b" " + decoded.encode()).replace(b" ", "▁".encode())
        return self.processor.normalize(decoded).encode()

    @cached_property
    def separable(self) -> np.ndarray:
        """Mask of adjacent byte pairs that no piece can span, indexed by little-endian value."""
        table = np.ones((256, 256), bool)
        table[0x80:0xC0] = False
        for piece in self.ids:
            for first, second in pairwise(piece.encode()):
                table[second, first] = False
        return table.ravel()

    @cached_property
    def surfaces(self) -> pa.Array:
        """The surface form of each piece as bytes, indexed by piece id."""
        forms = [b""] * self.processor.vocab_size()
        forms[self.processor.unk_id()] = self.processor.decode(
            [self.processor.unk_id()]
        ).encode()
        forms[self.first_byte_id : self.first_byte_id + 256] = [
            bytes([n]) for n in range(256)
        ]
        for piece, piece_id in self.ids.items():
            forms[piece_id] = piece.replace("▁", " ").encode()
        return pa.array(forms, pa.binary())

    def drops_first_space(self, piece_id: int) -> bool:
        """Return whether decoding strips this initial piece's leading space as a dummy prefix."""
        if piece_id not in self._dropped_spaces:
            decoded = self.processor.decode([piece_id]).encode()
            self._dropped_spaces[piece_id] = decoded != self.surfaces[piece_id].as_py()
        return self._dropped_spaces[piece_id]

    def piece_table(self) -> pa.Table:
        scores = {
            piece: self.processor.get_score(piece_id)
            for piece, piece_id in self.ids.items()
        }
        columns = {
            "piece": list(self.ids),
            "id": pa.array(self.ids.values(), pa.int32()),
        }
        if not self.is_bpe:
            return pa.table(
                {**columns, "score": pa.array(scores.values(), pa.float32())}
            )
        rank_of = {
            score: rank for rank, score in enumerate(sorted(set(scores.values()))[::-1])
        }
        ranks = {piece: rank_of[score] for piece, score in scores.items()}
        return pa.table(
            {
                **columns,
                "rank": pa.array(
                    (r if len(p) > 1 else None for p, r in ranks.items()), pa.int32()
                ),
                "left_length": pa.array(
                    (_find_merge_split(p, ranks) for p in ranks), pa.int32()
                ),
            }
        )

    def stem_table(self) -> pa.Table:
        """Return the maximum piece length for each prefix of ``_STEM + 1`` characters."""
        max_lengths = {
            p[: _STEM + 1]: len(p) for p in sorted(self.ids, key=len) if len(p) > _STEM
        }
        return pa.table(
            [
                pa.array(list(max_lengths), pa.string()),
                pa.array(max_lengths.values(), pa.int32()),
            ],
            ["stem", "reach"],
        )


@lru_cache(maxsize=1)
def model_for(serialized: bytes) -> PieceModel:
    return PieceModel(serialized)


def segment_words(words_df: DataFrame, model: PieceModel) -> DataFrame:
    """Add piece ``ids`` for each ``word``. Words must be distinct, non-empty and normalised.

    Out-of-vocabulary characters fall back to their UTF-8 byte pieces. No shuffle is needed if
    ``words_df`` is already partitioned by word.
    """
    spark = words_df.sparkSession
    if model.is_bpe:
        # Break rank ties from left to right, ordering each part before the piece it merges into.
        edge_expr = (
            "struct(rank, stop, -start, start, start + left_length AS split, id)"
        )
        best_edges_expr = _BPE_RECURSION
    else:
        edge_expr = "struct(stop, start, id, coalesce(score, -100F) AS score)"
        best_edges_expr = _UNIGRAM_RECURSION
    edge_ids_expr = f"""IF(edge.id IS NOT NULL, array(edge.id),
        transform(regexp_extract_all(hex(substring(word, edge.stop, 1)), '..', 0),
            digits -> int(conv(digits, 16, 10)) + {model.first_byte_id}))"""
    # Safe to broadcast: both tables are bounded by the vocabulary size, regardless of the corpus.
    stems_df = F.broadcast(spark.createDataFrame(model.stem_table()))
    pieces_df = F.broadcast(spark.createDataFrame(model.piece_table()))
    stops_expr = f"sequence(start + 1, least(start + coalesce(reach, {_STEM}), size))"
    return (
        words_df.selectExpr("*", "length(word) AS size")
        .selectExpr("*", "explode(sequence(0, size - 1)) AS start")
        .withColumn("stem", F.expr(f"substring(word, start + 1, {_STEM + 1})"))
        .join(stems_df, "stem", "left")
        .selectExpr("*", f"explode({stops_expr}) AS stop")
        .withColumn("piece", F.expr("substring(word, start + 1, stop - start)"))
        .join(pieces_df, "piece", "left")
        .filter("id IS NOT NULL OR stop - start = 1")
        .groupBy(*words_df.columns)
        .agg(F.expr(f"sort_array(collect_list({edge_expr})) AS edges"))
        .selectExpr(
            *words_df.columns,
            f"""aggregate(
                reverse({best_edges_expr}),
                named_struct('at', length(word), 'ids', CAST(array() AS array<int>)),
                (path, edge) -> IF(edge.stop = path.at,
                    named_struct('at', edge.start, 'ids', {edge_ids_expr} || path.ids), path)
            ).ids AS ids""",
        )
    )


def _find_merge_split(piece: str, ranks: dict[str, int]) -> int | None:
    """Return the length of the left part in the final BPE merge that produces ``piece``."""
    parts = list(piece)
    left_length = None
    prev_rank = 0
    while len(parts) > 1:
        candidates = enumerate(map("".join, pairwise(parts)))
        rank, pos = min((ranks.get(pair, math.inf), pos) for pos, pair in candidates)
        if not prev_rank <= rank < math.inf:
            raise ValueError(
                f"the piece {piece!r} is not built by merges of ascending rank"
            )
        left_length, prev_rank = len(parts[pos]), rank
        parts[pos : pos + 2] = [parts[pos] + parts[pos + 1]]
    return left_length


def _parse_model_section(serialized: bytes, section: int) -> dict[int, int | bytes]:
    """Parse the fields of one model submessage, which may be split across several records."""
    parts = (
        part
        for field_num, part in _iter_protobuf_fields(serialized)
        if field_num == section
    )
    return dict(_iter_protobuf_fields(b"".join(parts)))


def _iter_protobuf_fields(message: bytes) -> Iterator[tuple[int, int | bytes]]:
    """Yield ``(field number, value)`` pairs from a serialized protobuf message."""
    pos = 0

    def read_varint() -> int:
        nonlocal pos
        value = shift = 0
        while True:
            value, shift, pos = (
                value | (message[pos] & 0x7F) << shift,
                shift + 7,
                pos + 1,
            )
            if message[pos - 1] < 0x80:
                return value

    while pos < len(message):
        field_num, wire_type = divmod(read_varint(), 8)
        if wire_type == 0:
            yield field_num, read_varint()
        else:
            size = read_varint() if wire_type == 2 else {1: 8, 5: 4}[wire_type]
            yield field_num, message[pos : pos + size]
            pos += size
