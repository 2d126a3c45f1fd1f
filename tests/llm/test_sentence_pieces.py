import random
import struct
from pathlib import Path

import pytest
from hypothesis import given
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor

from marketpanel.llm.piece_lattice import model_for
from marketpanel.llm.sentence_pieces import decode_pieces, encode_pieces
from tests.llm.corpus import (
    WORDS,
    make_random_text,
    table,
    collect_sorted_tuples,
    with_clashing_columns,
)

# Synthetic texts with out-of-vocabulary characters, runs that cause score ties, and special-token lookalikes.
EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    "  two  spaces ",
    "a\n\tb\r\n",
    "<s> <unk> <0x41>",
    "😀𐍈 世界 ǆ\0",
]
EDGE_CASE_TEXTS += [
    char * n + "x" for char in " =-a." for n in (3, 5, 17, 33, 100, 700)
]


@pytest.fixture(scope="module")
def path(tokenizer_dir) -> str:
    return str(tokenizer_dir / "piece_bpe_32k.model")


def build_unigram_model(scores: dict[str, float]) -> bytes:
    """Return the serialized protobuf of a synthetic unigram model with byte fallback."""

    def serialize_piece(text: str, score: float, piece_type: int) -> bytes:
        text_bytes = text.encode()
        payload = bytes(
            [
                0x0A,
                len(text_bytes),
                *text_bytes,
                0x15,
                *struct.pack("<f", score),
                0x18,
                piece_type,
            ]
        )
        return bytes([0x0A, len(payload)]) + payload

    reserved_pieces = [
        serialize_piece("<unk>", 0, 2),
        *(serialize_piece(f"<0x{byte:02X}>", 0, 6) for byte in range(256)),
    ]
    normal_pieces = [serialize_piece(text, score, 1) for text, score in scores.items()]
    return b"".join(reserved_pieces + normal_pieces) + bytes.fromhex(
        "1205 1801 980201 1a02 2000"
    )


def assert_matches_sentencepiece(spark, model_path, texts, **options):
    processor = SentencePieceProcessor(model_file=model_path)
    encoded_df = encode_pieces(table(spark, enumerate(texts)), model_path, **options)
    results = sorted(decode_pieces(encoded_df, model_path).collect())
    assert [row.ids for row in results] == [
        processor.encode(text or "") for text in texts
    ]
    assert [row.text for row in results] == [text or "" for text in texts]


@pytest.mark.parametrize("broadcast_words", [0, 500, 1 << 18])
def test_bpe_ids_match_sentencepiece_and_round_trip(spark, path, broadcast_words):
    rng = random.Random(broadcast_words)
    processor = SentencePieceProcessor(model_file=path)
    texts = [
        processor.decode(rng.choices(range(259, 32_000), k=60)) for _ in range(150)
    ]
    texts += ["".join(rng.choices("aelnst  ", k=300)) for _ in range(50)]
    texts += [*EDGE_CASE_TEXTS, make_random_text(rng, 120_000)]
    assert_matches_sentencepiece(spark, path, texts, broadcast_words=broadcast_words)


def test_unigram_ids_match_sentencepiece(spark, tmp_path):
    rng = random.Random(0)
    pieces = sorted(
        {
            f"▁{word}"[start:end]
            for word in WORDS[:99]
            for end in range(7)
            for start in range(end)
        }
    )
    scores = {
        piece: -rng.uniform(2, 12) for piece in pieces if piece and "z" not in piece
    }
    (tmp_path / "unigram.model").write_bytes(build_unigram_model(scores))
    texts = [make_random_text(rng, 100) for _ in range(40)] + EDGE_CASE_TEXTS[:7]
    assert_matches_sentencepiece(spark, str(tmp_path / "unigram.model"), texts)


@pytest.mark.parametrize(
    "setting",
    ["", "1a02 2001", "1a02 1800"],
    ids=["as_stored", "trims_spaces", "no_first_space"],
)
@given(
    parts=st.lists(
        st.binary(max_size=3) | st.text(max_size=3).map(str.encode) | st.just(b" ")
    )
)
def test_normalization_matches_sentencepiece(path, setting, parts):
    model = model_for(Path(path).read_bytes() + bytes.fromhex(setting))
    text = b"".join(parts)
    expected = model.processor.normalize(text.decode(errors="replace"))
    assert model.normalize(text).decode() == expected


def test_handles_duplicate_rows_null_ids_and_clashing_columns(spark, path):
    rows = [(1, "one rare"), (1, "one rare"), (1, "another"), (None, "nobody's")]
    docs_df = with_clashing_columns(table(spark, rows)).selectExpr(
        "*", "'mine' AS `a``b`"
    )
    encoded_df = encode_pieces(docs_df, path, broadcast_words=0)
    decoded_df = decode_pieces(encoded_df, path).select(
        "doc_id", "text", "word", "`a.b`", "`a``b`"
    )
    assert collect_sorted_tuples(decoded_df) == sorted(
        [(*row, "mine", "mine", "mine") for row in rows], key=repr
    )


def test_verification_flags_round_trip_failure(spark, path):
    docs_df = table(spark, enumerate(["plain", None, "the space sign ▁ itself"]))
    verified_df = encode_pieces(docs_df, path, verify=True).select(
        "doc_id", "round_trip"
    )
    assert collect_sorted_tuples(verified_df) == [(0, True), (1, True), (2, False)]


def test_decodes_special_and_invalid_token_sequences(spark, path):
    token_sequences = [
        None,
        [],
        [1, 264, None, 2],
        [0],
        [-1],
        [3 + 0xC3],
        [3 + 0x20, 264],
    ]
    decoded_df = decode_pieces(
        table(spark, enumerate(token_sequences), "n int, ids array<int>"), path
    )
    texts = [row.text for row in sorted(decoded_df.collect())]
    assert texts == ["", "", "a", " ⁇ ", " ⁇ ", "\ufffd", "  a"]


def test_empty_table(spark, path):
    assert decode_pieces(encode_pieces(table(spark, []), path), path).isEmpty()
