import re
import unicodedata

import pytest

from marketpanel.functions import measures, text
from tests.support import assert_rows, create_df, collect_sorted_rows


def evaluate_column(spark, column):
    return spark.range(1).select(column).first()[0]


@pytest.mark.parametrize(
    ("name", "key"),
    [
        ("Côte d'Alba", "cote d alba"),
        ("Côte d’Alba", "cote dalba"),
        ("Łódź", "odz"),
        ("ﬁji", "fiji"),
        (" Ｎew\t  Land-2. ", "new land 2"),
        ("x", "x"),
        ("Шец", None),
        ("", None),
        (None, None),
    ],
)
def test_match_key(spark, name, key):
    assert collect_sorted_rows(
        create_df(spark, "name string", [(name,)]).select(text.match_key("name"))
    ) == [(key,)]


def test_match_key_agrees_with_python_on_every_assigned_character(spark):
    assigned_chars = [
        c
        for c in map(chr, range(0x30000))
        if unicodedata.category(c) not in ("Cn", "Cs")
    ]
    names = [
        "q".join(assigned_chars[start : start + 40])
        for start in range(0, len(assigned_chars), 40)
    ]

    def compute_expected_key(name: str) -> str:
        ascii_name = "".join(filter(str.isascii, unicodedata.normalize("NFKD", name)))
        return " ".join(re.findall("[0-9a-z]+", ascii_name.lower()))

    keys_df = create_df(spark, "name string", zip(names)).select(
        "name", text.match_key("name")
    )
    assert dict(keys_df.collect()) == {
        name: compute_expected_key(name) for name in names
    }


def test_words_and_trigrams_are_deduplicated(spark):
    assert evaluate_column(spark, text.words("'of b of a'")) == ["a", "b", "of"]
    assert evaluate_column(spark, text.trigrams("'aaaa b'")) == ["aaa", "aa ", "a b"]
    assert evaluate_column(spark, text.trigrams("'ab'")) == []


@pytest.mark.parametrize(
    ("function", "arguments", "expected"),
    [
        (measures.per_capita, ("CAST(1 AS decimal(38,4))", "1400000"), 1 / 1_400_000),
        (measures.per_capita, ("1", "0"), None),
        (measures.cagr, ("32", "1", 5), 1.0),
        (measures.cagr, ("0", "1", 5), -1.0),
        (measures.cagr, ("-1", "1", 5), None),
        (measures.cagr, ("1", "0", 5), None),
        (measures.total_growth, ("3", "2"), 0.5),
        (measures.total_growth, ("3", "NULL"), None),
        (measures.weighted_score, ({"1": 0.5, "NULL": 1.5},), 0.25),
        (measures.weighted_score, ({"1": 0},), 0.0),
        (measures.scale_round, ("0.125", 2), 0.12),
        (measures.scale_round, ("1.015", 2), 1.01),
        (measures.is_slip, ("0.3", "0.01", 30), True),
        (measures.is_slip, ("0.0101", "0.3", 30), False),
    ],
)
def test_measures(spark, function, arguments, expected):
    assert_rows(
        spark.range(1).select(function(*arguments)), [(expected,)], tolerance=1e-12
    )
