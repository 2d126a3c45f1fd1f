"""Tests for name resolution and star schema candidate rows."""

import pytest

from marketpanel import model
from marketpanel.operators import resolution
from marketpanel.operators.constraints import CheckFailedError, MissingColumnsError
from marketpanel.operators.reshape import canonicalize_headers, gather_years
from marketpanel.plans import curation, star
from marketpanel.queries import names
from marketpanel.sources import csv_files, exports, tables
from tests.support import assert_rows, create_df, collect_sorted_rows

REGISTER = [
    (1, "AAA", "Alba"),
    (2, "BBB", "Borea"),
    (3, "B22", "BOREA"),
    (4, None, "Cedra"),
    (5, "DDD", "Dorna"),
    (6, "SSS", "Шец"),
    (7, "AAA", "Old Alba"),
    (8, "NNN", None),
]
RULES = [
    (1, "Dorna", None, "exclude"),
    (2, "Dorna", "DDD", "map"),
    (3, "Alba", "ZZZ", "map"),
    (4, "Cedra", "AAA", "map"),
    (5, "Elmar", "ZZZ", "map"),
    (6, "Elmar", "NNN", "map"),
    (7, "Fenn", "aaa", "map"),
    (8, "Gaul", "AAA", "Map"),
    (9, None, "AAA", "map"),
]
EXPECTED = [
    ("Alba", "AAA", "exact", None),
    ("öld  alba", "AAA", "exact", None),
    ("Borea", "B22", "exact", None),
    ("Cedra", None, "unresolved", None),
    ("Dorna", None, "excluded", None),
    ("DORNA", "DDD", "exact", None),
    ("Elmar", "NNN", "override", None),
    ("Fenn", None, "invalid_override", "aaa"),
    ("Gaul", None, "unresolved", None),
    ("Шец", None, "unresolved", None),
    (None, None, "unresolved", None),
]


@pytest.fixture(scope="module")
def register(spark):
    return create_df(spark, f"line_no bigint, {model.DIM_COUNTRY.ddl}", REGISTER)


@pytest.fixture(scope="module")
def resolved(spark, register):
    rules = create_df(
        spark, "line_no bigint, source_name string, iso3 string, action string", RULES
    )
    return resolution.resolve_entities(
        create_df(spark, "source_name string", EXPECTED), register, rules
    )


def test_resolution_precedence_is_exclusion_then_label_then_mapping(resolved):
    assert_rows(resolved, EXPECTED)


def test_report_counts_invalid_overrides_as_unresolved(resolved):
    assert collect_sorted_rows(resolution.reconciliation_report(resolved)) == [
        (11, 4, 1, 1, 5, False)
    ]


def test_strict_check_raises_with_all_unresolved_names(resolved):
    with pytest.raises(CheckFailedError, match="Fenn") as exc_info:
        resolution.check_unresolved_names(resolved, strict=True)
    assert exc_info.value.violations.count() == 5
    assert resolution.check_unresolved_names(
        resolved.filter("iso3 IS NOT NULL"), strict=True
    ).isEmpty()


def test_dimension_keeps_first_row_per_key(register, resolved):
    assert_rows(
        star.build_country_candidates(register, resolved).select(
            "iso3", "country_name", "reason"
        ),
        [
            ("AAA", "Alba", None),
            ("B22", "BOREA", None),
            ("DDD", "Dorna", None),
            ("NNN", None, "name_missing"),
        ],
    )


def test_population_candidates_include_accepted_and_rejected_values(
    spark, register, resolved
):
    rows = [
        ("AAA", 5.9, 1.0),
        ("AAA", 5.1, -1.0),
        ("AAA", 5.0, 1.0),
        ("DDD", 0.0, -2.0),
    ]
    rows += [("NNN", 3.0), ("WLD", 9.0), (None, 9.0)]
    population_df = gather_years(
        create_df(spark, "iso3 string, y2000 double, ` 2001` double", rows),
        ["iso3"],
        "bigint",
    )
    countries = star.filter_accepted(star.build_country_candidates(register, resolved))
    assert_rows(
        star.build_population_candidates(population_df, resolved, countries),
        [
            ("AAA", 2000, 5, 1, None),
            ("AAA", 2000, 5, 2, "spare_copy"),
            ("AAA", 2001, 1, 2, "conflicting_values"),
            ("AAA", 2001, -1, 1, "conflicting_values"),
            ("DDD", 2000, 0, 1, None),
            ("DDD", 2001, -2, 1, "negative_population"),
            ("NNN", 2000, 3, 1, "unknown_country"),
        ],
    )


def test_canonicalizes_register_headers_and_rejects_duplicates(spark):
    raw_df = create_df(
        spark, "` Iso3Code ` string, label_EN string, `geo.shape` string", []
    )
    renamed_df = canonicalize_headers(raw_df, model.REGISTER_HEADERS)
    assert renamed_df.columns == ["iso3", "country_name", "geo.shape"]
    with pytest.raises(ValueError, match="iso3"):
        canonicalize_headers(
            raw_df.toDF("ISO3CODE", "iso3_code", "x"), model.REGISTER_HEADERS
        )


def test_register_without_key_column_is_rejected(spark, tmp_path):
    missing_key_df = create_df(spark, "line_no bigint, label_en string", [(1, "Alba")])
    missing_key_df.write.parquet(f"{tmp_path}/{tables.REGISTER}.parquet")
    with pytest.raises(MissingColumnsError, match="iso3"):
        names.label_lookup(spark, str(tmp_path))


def test_reconciliation_report_persists_excluded_names(spark, sample_dir, warehouse):
    counts = names.reconciliation_report(
        spark, str(sample_dir), warehouse.root.uri
    ).first()
    assert warehouse.read(curation.EXCLUDED_NAMES).count() == counts.excluded_count > 0


def test_draft_rules_round_trip_as_inactive_rules(spark, tmp_path):
    suggestions = [(' Alba, "Old" ', 1, "AAA", "Old Alba")]
    ddl = "source_name string, rank int, iso3 string, label_en string"
    curation.write_draft_rules(create_df(spark, ddl, suggestions), f"{tmp_path}/draft")
    rules = csv_files.scan_csv(spark, f"{tmp_path}/draft", exports.OVERRIDES)
    assert collect_sorted_rows(rules.select(*exports.OVERRIDES.columns)) == [
        (' Alba, "Old" ', "AAA", "suggested", 'suggestion 1: "Old Alba"')
    ]
    assert resolution.get_effective_rules(rules).isEmpty()
