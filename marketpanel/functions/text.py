"""Normalise names into match keys and compare them by word and trigram similarity."""

import string

from pyspark.sql import Column
from pyspark.sql import functions as F

_NON_ASCII = r"r'[^\x00-\x7F]+'"


def match_key(name: str) -> Column:
    """Lowercase a name and strip accents and punctuation, returning null if nothing remains.

    Applies Unicode NFKD decomposition, removes non-ASCII characters, and collapses each run of
    non-alphanumeric characters to one space. Spark has no built-in for the first step, so its
    bundled ICU library is called, and only for names that contain non-ASCII characters.
    """
    decomposed = f"reflect('com.ibm.icu.text.Normalizer', 'decompose', {name}, true)"
    ascii_name = f"if({name} RLIKE {_NON_ASCII}, regexp_replace({decomposed}, {_NON_ASCII}, ''), {name})"
    lowercased = f"translate({ascii_name}, '{string.ascii_uppercase}', '{string.ascii_lowercase}')"
    normalised = f"regexp_replace({lowercased}, '[^a-z0-9]+', ' ')"
    return F.expr(f"regexp_substr({normalised}, '[^ ](.*[^ ])?')")


def words(key: str) -> Column:
    """Return the sorted, distinct words of a match key."""
    return F.expr(f"sort_array(array_distinct(split({key}, ' ')))")


def trigrams(key: str) -> Column:
    """Return the distinct character trigrams of a match key; empty if it is too short."""
    return F.expr(f"array_distinct(regexp_extract_all({key}, '(?=(...))', 1))")


def jaccard(left: str, right: str) -> Column:
    """Return the Jaccard similarity (intersection over union) of two sets given as arrays."""
    overlap = f"size(array_intersect({left}, {right}))"
    return F.expr(f"try_divide({overlap}, size({left}) + size({right}) - {overlap})")
