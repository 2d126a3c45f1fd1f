"""Sentence- and rule-based licence detection (German et al., 2010) using only Spark SQL functions.

Each text is split into sentences. Sentences containing a legal keyword are normalised and mapped
to the identifiers of known licence sentences, or to ``UNKNOWN``. The rules are then applied in
order to the identifier sequence, and each consumes what it matches. This distinguishes the BSD
licences even though they share most of their sentences. The scan is a single projection and
requires no shuffle.
"""

from collections.abc import Collection, Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Ordered from least to most restrictive.
CATEGORIES = (
    "none public_domain permissive copyleft other restricted proprietary".split()
)

# Keyword prefilter: sentences containing none of these are treated as unrelated to licensing.
LEGAL_WORDS = (
    *(
        "licen",
        "reserved",
        "permission",
        "redistribut",
        "advertising",
        "warrant",
        "liable",
    ),
    *("domain", "unencumbered", "commons", "cc by", "cc-by", "cc0"),
    *(
        "gpl",
        "apache",
        "bsd",
        "under mit",
        "under isc",
        "the mpl",
        "under mpl",
        "under epl",
    ),
    *("cddl", "eupl", "gfdl", "odbl", "misrepresented"),
)

_GRANT = (
    r"(?:(?<!not )(?:licensed|released|distributed|available|published|provided|modify it) under"
    r"|subject to|governed by|license identifier|^license)\b.{0,80}?\b"
)
_VERSION = r"(?: license)?(?: version| v)? ?(\d(?:\.\d)?)"
_GNU_VERSION = r"(?:(?:.{0,90}? version | ?v ?| )(\d(?:\.\d)?))?"
_GNU = "general public license"
_GNU_FAMILY = ("AGPL", "LGPL", "GPL", "GFDL")
_CC = r"(?:cc by|creative commons attribution)"
_NC = " (?:nc|non ?commercial)"
_SA = " (?:sa|share ?alike)"
_ND = r" (?:nd|no ?deriv\w*)"
_CC_VERSION = rf"\b(?!(?:{_NC}|{_SA}|{_ND})\b)(?:{_VERSION})?"
_CC_TERMS = {
    "": "",
    "-SA": _SA,
    "-ND": _ND,
    "-NC": _NC,
    "-NC-SA": _NC + _SA,
    "-NC-ND": _NC + _ND,
}

# Regexes for known licence sentences in normalised text. A group captures the licence version.
SENTENCE_PATTERNS = {
    "RESERVED": r"all rights reserved",
    "MIT_GRANT": r"permission is hereby granted free of charge to any person obtaining a copy",
    "MIT_NOTICE": r"above copyright notice and this permission notice shall be included",
    "ISC_GRANT": r"permission to use copy modify and (?:or )?distribute this software for any "
    r"purpose with or without fee is hereby granted provided",
    "BSD_GRANT": r"redistribution and use in source and binary forms with or without modification",
    "BSD_SOURCE": r"redistributions of source code must retain",
    "BSD_BINARY": r"redistributions in binary form must reproduce",
    "BSD_ADVERTISING": r"all advertising materials mentioning features",
    "BSD_ENDORSEMENT": r"used to endorse or promote products",
    "ZERO_BSD_GRANT": r"permission to use copy modify and or distribute this software for any "
    r"purpose with or without fee is hereby granted$",
    "BOOST_GRANT": r"permission is hereby granted free of charge to any person or organization",
    "BOOST_NOTICE": r"copyright notices in the software and this entire statement",
    "ZLIB_GRANT": r"permission is granted to anyone to use this software for any purpose",
    "ZLIB_ORIGIN": r"origin of this software must not be misrepresented",
    "ZLIB_ALTERED": r"altered source versions must be plainly marked",
    "NO_WARRANTY": r"provided.{0,60} as is\b|without any warranty|on an as is basis",
    "NO_LIABILITY": r"in no event shall.{0,80} be liable",
    "UNENCUMBERED": r"free and unencumbered software",
    "PUBLIC_DOMAIN": r"(?<!not )(?:released into|dedicated to|placed in|is in) the public domain",
    "MIT": _GRANT + r"mit\b",
    "ISC": _GRANT + r"isc\b",
    "BSD2": _GRANT + r"(?:bsd 2 clause|2 clause bsd|simplified bsd)",
    "BSD3": _GRANT + r"(?:bsd 3 clause|3 clause bsd|new bsd|modified bsd)",
    "APACHE": _GRANT + rf"apache(?: software)?(?:{_VERSION})?",
    "MPL": _GRANT + rf"(?:mozilla public|mpl\b)(?:{_VERSION})?",
    "EPL": _GRANT + rf"(?:eclipse public|epl\b)(?:{_VERSION})?",
    "AGPL": _GRANT + rf"(?:affero {_GNU}|agpl){_GNU_VERSION}",
    "LGPL": _GRANT + rf"(?:(?:lesser|library) {_GNU}|lgpl){_GNU_VERSION}",
    "GPL": _GRANT + rf"(?:(?<!affero |lesser |library ){_GNU}|gpl){_GNU_VERSION}",
    "GFDL": rf"(?:{_GRANT}|this document under the terms of the gnu )"
    rf"(?:free documentation license|gfdl){_GNU_VERSION}",
    "EUPL": _GRANT + rf"(?:european union public|eupl\b)(?:{_VERSION})?",
    "CDDL": _GRANT + rf"(?:common development and distribution|cddl\b)(?:{_VERSION})?",
    "ODBL": _GRANT + r"(?:open database license|odbl\b)",
    "BOOST": _GRANT + r"(?:boost software license|bsl 1\.0)",
    "ZLIB": _GRANT + r"zlib\b",
    "ZERO_BSD": _GRANT + r"(?:0bsd|zero clause bsd|bsd zero clause)",
    "UNLICENSE": _GRANT + r"unlicense\b",
    "OR_LATER": r"any later version|\d or later",
    "CC0": _GRANT + r"(?:cc0|creative commons zero)",
    **{
        f"CC-BY{name}": _GRANT + _CC + terms + _CC_VERSION
        for name, terms in _CC_TERMS.items()
    },
}


class LicenseRule(NamedTuple):
    """Map consecutive sentence identifiers to a licence. A trailing ``?`` marks one as optional.

    ``{}`` in the licence is replaced by a hyphen and the version captured from the first sentence.
    """

    sentences: str
    license: str
    category: str


# Licences use SPDX identifiers. Longer sequences must precede the sequences they contain.
RULES = (
    *(
        LicenseRule(
            f"RESERVED? BSD_GRANT BSD_SOURCE BSD_BINARY {clauses}", name, "permissive"
        )
        for clauses, name in (
            ("BSD_ADVERTISING BSD_ENDORSEMENT", "BSD-4-Clause"),
            ("BSD_ENDORSEMENT", "BSD-3-Clause"),
            ("NO_WARRANTY", "BSD-2-Clause"),
        )
    ),
    LicenseRule("RESERVED? MIT_GRANT MIT_NOTICE", "MIT", "permissive"),
    LicenseRule("RESERVED? ISC_GRANT", "ISC", "permissive"),
    LicenseRule("RESERVED? ZERO_BSD_GRANT", "0BSD", "permissive"),
    LicenseRule("RESERVED? BOOST_GRANT BOOST_NOTICE", "BSL-1.0", "permissive"),
    LicenseRule("ZLIB_GRANT ZLIB_ORIGIN ZLIB_ALTERED", "Zlib", "permissive"),
    LicenseRule("UNENCUMBERED PUBLIC_DOMAIN", "Unlicense", "public_domain"),
    *(
        LicenseRule(f"{gnu} OR_LATER", gnu + "{}-or-later", "copyleft")
        for gnu in _GNU_FAMILY
    ),
    *(
        LicenseRule(name, name + "{}", "copyleft")
        for name in (*_GNU_FAMILY, "MPL", "EPL", "EUPL", "CDDL")
    ),
    LicenseRule("ODBL", "ODbL-1.0", "copyleft"),
    LicenseRule("APACHE", "Apache{}", "permissive"),
    LicenseRule("MIT", "MIT", "permissive"),
    LicenseRule("ISC", "ISC", "permissive"),
    LicenseRule("BSD2", "BSD-2-Clause", "permissive"),
    LicenseRule("BSD3", "BSD-3-Clause", "permissive"),
    LicenseRule("ZERO_BSD", "0BSD", "permissive"),
    LicenseRule("BOOST", "BSL-1.0", "permissive"),
    LicenseRule("ZLIB", "Zlib", "permissive"),
    LicenseRule("UNLICENSE", "Unlicense", "public_domain"),
    LicenseRule("CC0", "CC0-1.0", "public_domain"),
    LicenseRule("CC-BY", "CC-BY{}", "permissive"),
    LicenseRule("CC-BY-SA", "CC-BY-SA{}", "copyleft"),
    *(
        LicenseRule(f"CC-BY-{t}", f"CC-BY-{t}{{}}", "restricted")
        for t in ("ND", "NC", "NC-SA", "NC-ND")
    ),
    LicenseRule("PUBLIC_DOMAIN", "LicenseRef-Public-Domain", "public_domain"),
    *(
        LicenseRule(f"{n}_GRANT", "LicenseRef-Modified", "other")
        for n in ("BSD", "MIT", "BOOST", "ZLIB")
    ),
    LicenseRule("RESERVED", "LicenseRef-All-Rights-Reserved", "proprietary"),
)

# A full stop after "v" (version), "inc" or "ltd" is not a sentence boundary.
_SENTENCE_END = r"(?<!\bv|\binc|\bltd)[.!?][\"')]?\s|\n[ \t#*/]*\r?\n"


def scan_licenses(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    sentence_patterns: Mapping[str, str] = SENTENCE_PATTERNS,
    rules: Sequence[LicenseRule] = RULES,
    legal_words: Sequence[str] = LEGAL_WORDS,
) -> DataFrame:
    """Return ``doc_id``, ``licenses``, ``category`` and ``sentence_ids`` for each input row.

    ``licenses`` lists the distinct licences detected anywhere in the text, in order of appearance.
    ``category`` is their most restrictive category, or ``none``. ``sentence_ids`` lists the matched
    sentences, with ``UNKNOWN`` marking unrecognised legal wording that may need manual review.

    Null or empty text yields no licences. Rows with null ids and duplicate rows are scanned
    normally. Empty input returns no rows.
    """
    texts_df = docs.select(
        F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text")
    )
    return _detect_licenses(texts_df, "doc_id", sentence_patterns, rules, legal_words)


def drop_by_license(
    docs: DataFrame,
    refused: Collection[str] = ("restricted", "proprietary"),
    text_col: str = "text",
    sentence_patterns: Mapping[str, str] = SENTENCE_PATTERNS,
    rules: Sequence[LicenseRule] = RULES,
    legal_words: Sequence[str] = LEGAL_WORDS,
) -> DataFrame:
    """Drop rows whose ``scan_licenses`` category is in ``refused``, preserving all columns.

    Rows with no detected licence, including those with null or empty text, are kept unless
    ``refused`` contains ``none``.
    """
    if unknown := set(refused) - set(CATEGORIES):
        raise ValueError(
            f"unknown categories {sorted(unknown)}; choose among {CATEGORIES}"
        )
    texts_df = docs.select(
        F.struct("*").alias("original"), F.col(text_col).alias("text")
    )
    scanned_df = _detect_licenses(
        texts_df, "original", sentence_patterns, rules, legal_words
    )
    # Use explode because a filter would be pushed below the licence scan and would lower-case the
    # text again for each keyword.
    allowed = F.array_except(
        F.array("category"), F.lit(list(refused)).cast("array<string>")
    )
    return scanned_df.select("original", F.explode(allowed)).select("original.*")


def _detect_licenses(
    texts_df: DataFrame,
    key_col: str,
    sentence_patterns: Mapping[str, str],
    rules: Sequence[LicenseRule],
    legal_words: Sequence[str],
) -> DataFrame:
    """Return each row's ``key_col`` with the licences, category and sentence ids of its ``text``."""

    def has_legal_word(text: Column) -> Column:
        return F.greatest(F.lit(False), *(text.contains(word) for word in legal_words))

    text = F.col("text")
    candidates = F.filter(F.split(text, _SENTENCE_END), has_legal_word)
    normalised = F.transform(candidates, lambda s: _normalise(s))
    sentence_ids = F.flatten(
        F.transform(normalised, lambda s: _match_sentences(s, sentence_patterns))
    )

    sequence = F.expr("array_join(transform(ids, id -> '<' || id || '>'), '')")
    for rule in rules:
        sequence = F.regexp_replace(
            sequence, _build_rule_pattern(rule), _build_rule_replacement(rule)
        )
    license_names = F.regexp_extract_all("matched", F.lit(r"\[\d(.*?)]"))
    category_ranks = F.regexp_extract_all("matched", F.lit(r"\[(\d)")).cast(
        "array<int>"
    )
    return (
        texts_df.select(key_col, F.lower(text.cast("string")).alias("text"))
        .select(
            key_col,
            F.when(has_legal_word(text), sentence_ids)
            .otherwise(F.array())
            .alias("ids"),
        )
        .select(key_col, "ids", sequence.alias("matched"))
        .select(
            key_col,
            F.array_distinct(license_names).alias("licenses"),
            F.lit(CATEGORIES)[F.array_max(F.array_append(category_ranks, 0))].alias(
                "category"
            ),
            F.transform("ids", lambda name: F.substring_index(name, ":", 1)).alias(
                "sentence_ids"
            ),
        )
    )


def _normalise(sentence: Column) -> Column:
    """Keep only words and version numbers, so matching ignores line breaks and comment markers."""
    words = F.regexp_replace(sentence, r"(?<!\d)\.|\.(?!\d)", " ")
    words = F.trim(F.regexp_replace(words, r"[^\p{L}\d.]+", " "))
    return F.replace(words, F.lit("licence"), F.lit("license"))


def _match_sentences(sentence: Column, sentence_patterns: Mapping[str, str]) -> Column:
    """Return ``NAME:version`` for each pattern found in ``sentence``, in order of appearance."""

    def match_pattern(name: str, pattern: str) -> Column:
        version = F.regexp_extract(sentence, f"(?:{pattern})()", 1)
        version = F.regexp_replace(
            F.regexp_replace(version, r"^\d$", "$0.0"), "^.", "-$0"
        )
        return F.struct(
            F.regexp_instr(sentence, F.lit(pattern)).alias("at"),
            F.concat(F.lit(f"{name}:"), version).alias("id"),
        )

    matches = F.array(
        *(match_pattern(name, pattern) for name, pattern in sentence_patterns.items())
    )
    matched_ids = F.array_join(
        F.sort_array(F.filter(matches, lambda m: m["at"] > 0))["id"], " "
    )
    return F.split(F.regexp_replace(matched_ids, "^$", "UNKNOWN:"), " ")


def _build_rule_pattern(rule: LicenseRule) -> str:
    return "".join(
        f"(?:<{name.rstrip('?')}:([^>]*)>){'?' * name.endswith('?')}"
        for name in rule.sentences.split()
    )


def _build_rule_replacement(rule: LicenseRule) -> str:
    return f"[{CATEGORIES.index(rule.category)}{rule.license.format('$1')}]"
