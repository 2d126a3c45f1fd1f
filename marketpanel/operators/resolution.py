"""Entity resolution: map a publisher's source names to the keys of a reference table.

The *register* (reference table) has ``line_no`` (order), ``iso3`` (key), ``country_name`` (label).
*Rules* are manual overrides with ``line_no``, ``source_name``, ``iso3`` and an ``action`` of
'map' or 'exclude'. All three inputs grow with the data, so they are joined and never collected.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketpanel.functions.sql import exprs
from marketpanel.functions.text import match_key
from marketpanel.operators.constraints import enforce
from marketpanel.operators.joins import lookup_join, anti_join
from marketpanel.operators.reshape import dedupe_last

IS_RESOLVED = "status IN ('exact', 'override')"
FAILS_RESOLUTION = "status IN ('unresolved', 'invalid_override')"


def normalize_names(df: DataFrame, name_col: str) -> DataFrame:
    """Add a normalized ``match_key`` derived from ``name_col``."""
    return df.withColumn("match_key", match_key(name_col))


def build_name_lookup(register: DataFrame) -> DataFrame:
    """Build a label lookup with one row per match key, keeping the last line on collisions.

    ``row_count`` and ``key_count`` count the rows and distinct keys that share the match key.
    """
    return (
        normalize_names(
            register.select("line_no", "iso3", "country_name"), "country_name"
        )
        .filter("match_key IS NOT NULL")
        .groupBy("match_key")
        .agg(
            *exprs(
                "max_by(iso3, line_no) AS iso3",
                "max_by(country_name, line_no) AS label_en",
                "max(line_no) AS line_no",
                "count(*) AS row_count",
                "count(DISTINCT iso3) AS key_count",
            )
        )
    )


def match_labels(names: DataFrame, register: DataFrame) -> DataFrame:
    """Match each ``source_name`` to a label, adding ``match_key``, ``is_hit``, ``label_iso3``."""
    labels = build_name_lookup(register).selectExpr(
        "match_key", "iso3 AS label_iso3", "true AS is_hit"
    )
    matched = lookup_join(
        normalize_names(names, "source_name"), labels, "match_key", "left"
    )
    return matched.fillna({"is_hit": False})


def get_effective_rules(rules: DataFrame, within: Sequence[str] = ()) -> DataFrame:
    """Return the effective rule for each name: its last exclusion, otherwise its last mapping."""
    valid = rules.filter("source_name IS NOT NULL AND action IN ('map', 'exclude')")
    effective = dedupe_last(
        valid, [*within, "source_name"], "struct(action = 'exclude', line_no)"
    )
    return effective.withColumn("iso3", F.expr("if(action = 'map', iso3, NULL)"))


def flag_valid_targets(rules: DataFrame, register: DataFrame) -> DataFrame:
    """Add ``is_listed``: true if the rule's ``iso3`` exists in the register, otherwise null."""
    keys = register.selectExpr("iso3", "true AS is_listed").distinct()
    return lookup_join(rules, keys, "iso3", "left")


def resolve_entities(
    names: DataFrame, register: DataFrame, rules: DataFrame
) -> DataFrame:
    """Add ``status``, ``iso3`` and ``bad_target`` to each distinct ``source_name``.

    Precedence is exclusion, then label match, then mapping, so a mapping cannot correct a wrong
    label match. No name is dropped: the remaining ones are marked 'unresolved', or
    'invalid_override' if they map to a ``bad_target`` that is missing from the register.
    """
    effective_rules = flag_valid_targets(
        get_effective_rules(rules), register
    ).selectExpr("source_name", "action", "iso3 AS target", "is_listed")
    status = """
        CASE WHEN action = 'exclude' THEN 'excluded'
             WHEN is_hit THEN if(label_iso3 IS NULL, 'unresolved', 'exact')
             WHEN action = 'map' THEN if(is_listed, 'override', 'invalid_override')
             ELSE 'unresolved' END"""
    return (
        match_labels(names, register)
        .join(effective_rules, "source_name", "left")
        .withColumn("status", F.expr(status))
        .selectExpr(
            *names.columns,
            "CASE status WHEN 'exact' THEN label_iso3 WHEN 'override' THEN target END AS iso3",
            "status",
            "if(status = 'invalid_override', target, NULL) AS bad_target",
        )
    )


def build_crosswalk(resolution: DataFrame) -> DataFrame:
    """Return ``source_name`` and ``iso3`` for the resolved names. Several names may share a key."""
    return resolution.filter(IS_RESOLVED).select("source_name", "iso3")


def join_country_key(df: DataFrame, resolution: DataFrame) -> DataFrame:
    """Add ``iso3`` by joining on ``source_name``, keeping only rows with a resolved name."""
    return df.join(build_crosswalk(resolution), "source_name")


def invalid_overrides(rules: DataFrame, register: DataFrame) -> DataFrame:
    """Return the mappings whose target is missing from the register, including unused ones."""
    mappings = rules.filter("action = 'map'")
    return anti_join(mappings, register, "iso3").select(
        "line_no", "source_name", "iso3"
    )


def reconciliation_report(resolution: DataFrame) -> DataFrame:
    """Return a single-row summary of name counts by resolution status."""
    return resolution.selectExpr(
        "count(*) AS name_count",
        "count_if(status = 'exact') AS exact_count",
        "count_if(status = 'override') AS override_count",
        "count_if(status = 'excluded') AS excluded_count",
        f"count_if({FAILS_RESOLUTION}) AS unresolved_count",
        f"count_if({FAILS_RESOLUTION}) = 0 AS gate_passed",
    )


def build_reconciliation_details(resolution: DataFrame) -> DataFrame:
    """Return a ``name_count`` each for 'exact' and 'override', plus one row per remaining name."""
    name_expr = f"if({IS_RESOLVED}, NULL, source_name) AS source_name"
    zero_counts = resolution.sparkSession.sql(
        "SELECT explode(array('exact', 'override')), NULL, NULL, 0"
    )
    return (
        resolution.selectExpr("status", name_expr, "bad_target", "1L AS name_count")
        .union(zero_counts)
        .groupBy("status", "source_name", "bad_target")
        .agg(F.expr("sum(name_count) AS name_count"))
    )


def check_unresolved_names(resolution: DataFrame, strict: bool = False) -> DataFrame:
    """Return the names that need manual review. With ``strict``, raise if there are any."""
    unresolved = resolution.filter(FAILS_RESOLUTION).drop("iso3")
    if strict:
        enforce("unresolved", unresolved)
    return unresolved
