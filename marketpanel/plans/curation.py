"""Tools for maintaining the rule file. Nothing here modifies entity resolution results.

Fuzzy matching can produce high-scoring false positives for countries with similar names, so its
results are only used as suggestions.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketpanel.functions.sql import exprs
from marketpanel.operators import resolution as resolve
from marketpanel.operators.components import connected_components
from marketpanel.operators.joins import semi_join, lookup_join, union_with_label
from marketpanel.operators.ordering import top_k
from marketpanel.operators.reshape import dedupe_first
from marketpanel.operators.similarity import (
    containing_all_words,
    similar_trigrams,
    within_two_edits,
)
from marketpanel.plans import star
from marketpanel.runtime.scratch import materialize
from marketpanel.runtime.threads import run_concurrently
from marketpanel.schema import Table
from marketpanel.sources.warehouse import Release

SUGGESTIONS_PER_NAME = 3

RECONCILIATION = Table(
    "reports.reconciliation",
    {
        "name_count": "bigint",
        "exact_count": "bigint",
        "override_count": "bigint",
        "excluded_count": "bigint",
        "unresolved_count": "bigint",
        "gate_passed": "boolean",
    },
)
EXCLUDED_NAMES = Table(
    "reports.excluded_names", {"source_name": "string", "row_count": "bigint"}
)


def excluded_names(resolution: DataFrame) -> DataFrame:
    return resolution.filter("status = 'excluded'").select(*EXCLUDED_NAMES.columns)


def write_reconciliation(release: Release, resolution: DataFrame) -> None:
    """Write the resolution status counts and the list of excluded names."""
    resolution = materialize(resolution)
    run_concurrently(
        release.spark,
        lambda: release.replace(
            RECONCILIATION, resolve.reconciliation_report(resolution)
        ),
        lambda: release.replace(EXCLUDED_NAMES, excluded_names(resolution)),
    )


def ambiguous_names(resolution: DataFrame, register: DataFrame) -> DataFrame:
    """Find names whose label matches multiple country keys, with register order as tie-breaker."""
    ambiguous_labels = resolve.build_name_lookup(register).filter("key_count > 1")
    return lookup_join(
        resolve.normalize_names(resolution.filter("status = 'exact'"), "source_name"),
        ambiguous_labels.select("match_key", "line_no", "key_count"),
        "match_key",
    ).select("source_name", "iso3", "line_no", "key_count", "row_count")


def evaluate_rule_effects(
    rules: DataFrame, coverage: DataFrame, register: DataFrame
) -> DataFrame:
    """Report whether each rule applies, and if not, why. ``coverage`` holds the source names."""
    effective_rules = resolve.get_effective_rules(rules).selectExpr(
        "source_name", "action AS deciding_action", "line_no AS deciding_line"
    )
    matched_rules = effective_rules.join(coverage, "source_name")
    effect_expr = """
        CASE WHEN source_name IS NULL OR (action IN ('map', 'exclude')) IS NOT TRUE THEN 'ignored'
             WHEN is_hit IS NULL THEN 'unused'
             WHEN action = 'exclude' THEN 'excludes'
             WHEN deciding_action = 'exclude' THEN 'overruled'
             WHEN is_hit THEN 'shadowed'
             WHEN line_no < deciding_line THEN 'superseded'
             WHEN is_listed THEN 'maps'
             ELSE 'invalid' END AS effect"""
    flagged_rules = resolve.flag_valid_targets(rules, register)
    return lookup_join(flagged_rules, matched_rules, "source_name", "left").selectExpr(
        "line_no", "source_name", effect_expr
    )


def get_mappable_labels(register: DataFrame) -> DataFrame:
    """Return ``match_key``, ``iso3`` and ``label_en`` for each label a name can be mapped to."""
    return (
        resolve.build_name_lookup(register)
        .filter("iso3 IS NOT NULL")
        .select("match_key", "iso3", "label_en")
    )


def _match_names_to_labels(
    names: DataFrame,
    register: DataFrame,
    find_pairs: Callable[[DataFrame, DataFrame], DataFrame],
) -> DataFrame:
    """Pair source names with register labels by applying ``find_pairs`` to their match keys."""
    names, labels = run_concurrently(
        names.sparkSession,
        lambda: materialize(
            names.filter("match_key IS NOT NULL").select("source_name", "match_key")
        ),
        lambda: materialize(get_mappable_labels(register)),
    )
    return (
        find_pairs(names.select("match_key").distinct(), labels)
        .join(labels.withColumnRenamed("match_key", "other_key"), "other_key")
        .join(names.withColumnRenamed("match_key", "key"), "key")
    )


def _suggest_labels(
    resolution: DataFrame,
    register: DataFrame,
    find_pairs: Callable[[DataFrame, DataFrame], DataFrame],
    cost_col: str,
) -> DataFrame:
    def find_top_matches(keys: DataFrame, labels: DataFrame) -> DataFrame:
        return top_k(
            find_pairs(keys, labels),
            [cost_col, "other_key"],
            SUGGESTIONS_PER_NAME,
            by=["key"],
        )

    unresolved = resolve.normalize_names(
        resolve.check_unresolved_names(resolution), "source_name"
    )
    return _match_names_to_labels(unresolved, register, find_top_matches).select(
        "source_name", "rank", "iso3", "label_en", cost_col
    )


def suggest_by_spelling(resolution: DataFrame, register: DataFrame) -> DataFrame:
    """Suggest the three closest labels within edit distance 2 of each unresolved name."""
    return _suggest_labels(resolution, register, within_two_edits, "distance")


def suggest_by_words(resolution: DataFrame, register: DataFrame) -> DataFrame:
    """Suggest the three shortest labels that contain all the words of each unresolved name."""
    return _suggest_labels(resolution, register, containing_all_words, "extra_words")


def write_draft_rules(suggestions: DataFrame, output_dir: str) -> None:
    """Write suggestions in the rule file format to ``output_dir``, which must not exist yet.

    Their action is 'suggested', which the resolver ignores until a reviewer changes it to 'map'.
    """
    note_expr = """format_string('suggestion %d: "%s"', rank, label_en) AS note"""
    (
        suggestions.orderBy("source_name", "rank")
        .selectExpr("source_name", "iso3", "'suggested' AS action", note_expr)
        .write.csv(
            output_dir,
            header=True,
            escape='"',
            ignoreLeadingWhiteSpace=False,
            ignoreTrailingWhiteSpace=False,
        )
    )


def select_best_drafts(resolution: DataFrame, register: DataFrame) -> DataFrame:
    """Select the best spelling match per unresolved name, falling back to the best word match."""
    spelling_matches, word_matches = run_concurrently(
        register.sparkSession,
        lambda: suggest_by_spelling(resolution, register),
        lambda: suggest_by_words(resolution, register),
    )
    top_matches = union_with_label(
        {"spelling": spelling_matches, "words": word_matches}, "method"
    ).filter("rank = 1")
    best_matches = dedupe_first(top_matches, ["source_name"], "method <> 'spelling'")
    return best_matches.select("source_name", "iso3")


def preview_drafts(
    sources: star.Sources, drafts: DataFrame, countries: DataFrame
) -> DataFrame:
    """Preview the impact of appending all ``drafts`` to the rule file as mappings.

    For each draft, return the name's ``status_after``, its year count, the number of years that
    overlap with another name for the same country (and would be summed), and the change in that
    country's facts.
    """
    mappings = drafts.selectExpr("*", "'map' AS action")
    rules = union_with_label({"curated": sources.rules, "draft": mappings}, "kind")
    rules = rules.withColumn("line_no", F.expr("struct(kind = 'draft', line_no)"))
    names_before = star.resolve_names(sources)
    names_after, reported = run_concurrently(
        drafts.sparkSession,
        lambda: materialize(
            resolve.resolve_entities(
                names_before.select("source_name"), sources.register, rules
            )
        ),
        lambda: materialize(star.aggregate_reported_quantities(sources.observations)),
    )

    def build_signed_facts(resolution: DataFrame, sign: int) -> DataFrame:
        affected_names = semi_join(resolution, drafts, "iso3")
        facts = star.filter_accepted(
            star.build_coffee_candidates(reported, affected_names, countries)
        )
        return facts.selectExpr(
            "iso3", f"{sign} AS sign", "domestic_consumption_kg AS kg"
        )

    changes = (
        build_signed_facts(names_before, -1)
        .union(build_signed_facts(names_after, 1))
        .groupBy("iso3")
        .agg(
            *exprs(
                "count_if(sign < 0) AS facts_before",
                "count_if(sign > 0) AS facts_after",
                "sum(if(sign > 0, kg, -kg)) AS consumption_change_kg",
            )
        )
    )
    preview = drafts.join(
        names_after.selectExpr("source_name", "status AS status_after"), "source_name"
    )
    name_counts = (
        resolve.join_country_key(reported, names_after)
        .groupBy("iso3", "market_year")
        .count()
    )
    year_counts = (
        lookup_join(
            preview.join(reported, "source_name"),
            name_counts,
            ["iso3", "market_year"],
            "left",
        )
        .groupBy("source_name")
        .agg(
            *exprs(
                "count(*) AS year_count",
                "count_if(count > int(status_after = 'override')) AS overlap_years",
            )
        )
    )
    metric_cols = (*year_counts.columns[1:], *changes.columns[1:])
    preview = preview.join(year_counts, "source_name", "left")
    return lookup_join(preview, changes, "iso3", "left").selectExpr(
        "source_name",
        "iso3",
        "status_after",
        *(f"coalesce({c}, 0) AS {c}" for c in metric_cols),
    )


def find_similar_labels(coverage: DataFrame, register: DataFrame) -> DataFrame:
    """Find labels that share at least half their trigrams with an unmatched name.

    The search is approximate and may miss a few matches.
    """
    pairs = _match_names_to_labels(
        coverage.filter("NOT is_hit"), register, similar_trigrams
    )
    return pairs.selectExpr(
        "source_name", "other_key AS label_key", "iso3", "similarity"
    )


def confusable_labels(register: DataFrame) -> DataFrame:
    """Find pairs of different countries whose labels have an edit distance of 1 or 2."""
    labels = materialize(get_mappable_labels(register))
    return (
        within_two_edits(labels)
        .toDF("key_a", "key_b", "distance")
        .join(labels.selectExpr("match_key AS key_a", "iso3 AS iso3_a"), "key_a")
        .join(labels.selectExpr("match_key AS key_b", "iso3 AS iso3_b"), "key_b")
        .filter("iso3_a <> iso3_b")
        .select("key_a", "key_b", "iso3_a", "iso3_b", "distance")
    )


def name_lineages(
    observations: DataFrame, register: DataFrame, rules: DataFrame
) -> DataFrame:
    """Group names into connected components, linked by a shared source code or country key.

    Each ``lineage`` is identified by its lexicographically smallest name. ``lineage_iso3`` is set
    only if all its resolved names map to the same country.
    """
    name_codes = materialize(
        observations.filter("country_name IS NOT NULL")
        .selectExpr("country_name AS source_name", "country_code AS link")
        .distinct()
    )
    resolution = resolve.resolve_entities(
        name_codes.select("source_name").distinct(), register, rules
    )
    names = materialize(resolution.select("source_name", "iso3"))
    links = union_with_label(
        {"code": name_codes, "key": names.toDF("source_name", "link")}, "kind"
    ).dropna()
    # Link each name to its group's smallest name, so connecting a group takes one edge per name.
    hubs = links.groupBy("kind", "link").agg(F.expr("min(source_name) AS b"))
    edges = lookup_join(links, hubs, ["kind", "link"]).selectExpr(
        "source_name AS a", "b"
    )
    components = connected_components(edges.filter("a <> b")).toDF(
        "source_name", "component"
    )
    members = materialize(
        names.join(components, "source_name", "left").selectExpr(
            "source_name", "iso3", "coalesce(component, source_name) AS component"
        )
    )
    lineages = members.groupBy("component").agg(
        *exprs(
            "min(source_name) AS lineage",
            "count(*) AS name_count",
            "if(min(iso3) = max(iso3), min(iso3), NULL) AS lineage_iso3",
        )
    )
    return lookup_join(members, lineages, "component").drop("component", "iso3")
