"""Helpers for building small test corpora. All text is synthetic."""

import random

from tests.support import create_df

DOCUMENT_SCHEMA = "doc_id long, text string"

# Names that collide with the operators' intermediate and output columns.
CLASHING_COLUMNS = (
    *(
        "original",
        "row_hash",
        "row_no",
        "kept",
        "text_sha256",
        "starts",
        "cut",
        "result",
    ),
    *("node", "score", "ids", "word", "route", "kept_bytes", "a.b"),
)


def make_vocabulary(size: int, seed: int = 0) -> list[str]:
    rng = random.Random(seed)
    syllables = [
        c + v for c in "bdfghklmnprstvz" for v in ("a", "e", "i", "o", "u", "é", "ü")
    ]
    return ["".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(size)]


WORDS = make_vocabulary(3000)


def make_random_text(
    rng: random.Random, num_words: int, vocabulary: list[str] = WORDS
) -> str:
    return " ".join(rng.choices(vocabulary, k=num_words))


def table(spark, rows, schema: str = DOCUMENT_SCHEMA, partitions: int = 3):
    return create_df(spark, schema, rows).coalesce(partitions)


def with_clashing_columns(df):
    return df.selectExpr("*", *(f"'mine' AS `{name}`" for name in CLASHING_COLUMNS))


def collect_sorted_tuples(df) -> list[tuple]:
    """Collect all rows as tuples in a deterministic, null-safe order."""
    return sorted(map(tuple, df.collect()), key=repr)
