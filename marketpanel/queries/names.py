"""Jobs that resolve reported country names and help maintain the override rules."""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from marketpanel.operators import resolution
from marketpanel.plans import curation, profile
from marketpanel.queries.dataset import Dataset, open_warehouse
from marketpanel.runtime.scratch import materialize, new_scratch_path
from marketpanel.sources.tables import OBSERVATIONS, REGISTER, RULES

UNRESOLVED_NAME_COLUMNS = (
    "source_name",
    "status",
    "bad_target",
    "row_count",
    "first_year",
    "last_year",
)


def normalize_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the normalised match key for each reported name and register label."""
    observations, register = Dataset(spark, data_dir).open(OBSERVATIONS, REGISTER)
    names = observations.select("country_name").union(register.select("country_name"))
    return resolution.normalize_names(names.toDF("name").dropna().distinct(), "name")


def label_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the lookup table from normalised label to country key, showing label collisions."""
    return resolution.build_name_lookup(Dataset(spark, data_dir).table(REGISTER))


def resolve_countries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each reported name with its country key and resolution status."""
    return Dataset(spark, data_dir).resolution.select("source_name", "iso3", "status")


def reconciliation_report(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Count names by resolution status, writing the counts and excluded names to the warehouse."""
    warehouse = open_warehouse(spark, warehouse_dir)
    with warehouse.release() as release:
        curation.write_reconciliation(release, Dataset(spark, data_dir).resolution)
    return warehouse.read(curation.RECONCILIATION)


def excluded_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the names explicitly excluded by a rule, such as trade blocs, with row counts."""
    return curation.excluded_names(Dataset(spark, data_dir).resolution)


def ambiguous_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find names that resolve successfully even though several countries share their label."""
    dataset = Dataset(spark, data_dir)
    return curation.ambiguous_names(dataset.resolution, dataset.table(REGISTER))


def unresolved_names_gate(
    spark: SparkSession, data_dir: str, strict: bool = False
) -> DataFrame:
    """Return the names that would fail a strict load. With ``strict``, raise if there are any."""
    unresolved = resolution.check_unresolved_names(
        Dataset(spark, data_dir).resolution, strict
    )
    return unresolved.select(*UNRESOLVED_NAME_COLUMNS)


def invalid_overrides(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find mapping rules whose target key is missing from the register."""
    return resolution.invalid_overrides(*Dataset(spark, data_dir).open(RULES, REGISTER))


def override_rule_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each override rule takes effect, and the reason if it does not."""
    observations, register, rules = Dataset(spark, data_dir).open(
        OBSERVATIONS, REGISTER, RULES
    )
    return curation.evaluate_rule_effects(
        rules, profile.compute_match_coverage(observations, register), register
    )


def suggest_overrides(
    spark: SparkSession, data_dir: str, draft_dir: str | None = None
) -> DataFrame:
    """Fuzzy-match unresolved names to labels, also writing the suggestions as a draft rule file."""
    dataset = Dataset(spark, data_dir)
    suggestions = materialize(
        curation.suggest_by_spelling(dataset.resolution, dataset.table(REGISTER))
    )
    curation.write_draft_rules(
        suggestions, draft_dir or new_scratch_path(spark, "draft-rules")
    )
    return suggestions


def suggest_overrides_by_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest formal country names that contain every token of an unresolved name."""
    dataset = Dataset(spark, data_dir)
    return curation.suggest_by_words(dataset.resolution, dataset.table(REGISTER))


def preview_draft_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dry-run the best suggestions, reporting resolved names, double counting and fact changes."""
    dataset = Dataset(spark, data_dir)
    sources = replace(
        dataset.coffee_sources, resolution=materialize(dataset.resolution)
    )
    drafts = materialize(
        curation.select_best_drafts(sources.resolution, sources.register)
    )
    return curation.preview_drafts(sources, drafts, dataset.countries)


def approx_similar_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find labels similar to each unmatched name as override candidates. May miss a few matches."""
    observations, register = Dataset(spark, data_dir).open(OBSERVATIONS, REGISTER)
    return curation.find_similar_labels(
        profile.compute_match_coverage(observations, register), register
    )


def confusable_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find distinct countries with near-identical labels that fuzzy matching would confuse."""
    return curation.confusable_labels(Dataset(spark, data_dir).table(REGISTER))


def name_lineages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group names by territory, following name and code changes transitively."""
    return curation.name_lineages(
        *Dataset(spark, data_dir).open(OBSERVATIONS, REGISTER, RULES)
    )
