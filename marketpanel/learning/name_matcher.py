"""Match unresolved names to register labels with a model trained on curated mappings.

Names and labels differ by typos and by stop words such as "Republic of" or "(North)". Stop words
are frequent or short, so a string's longest rare word is used as its *core*. A label is a candidate
for a name if their keys or cores are within edit distance two, if they share half their trigrams,
or if it contains all the name's words. Every register row is considered, even if another key has
the same label. A logistic regression over several similarity features ranks the candidates.
"""

from functools import partial

from pyspark.ml.classification import LogisticRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketpanel.functions.text import jaccard, match_key, trigrams, words
from marketpanel.learning.linear import fit_linear
from marketpanel.operators.joins import lookup_join, union_all
from marketpanel.operators.reshape import dedupe_first
from marketpanel.operators.resolution import FAILS_RESOLUTION
from marketpanel.operators.similarity import (
    MAX_EDIT_DISTANCE,
    containing_all_words,
    similar_trigrams,
    within_two_edits,
)
from marketpanel.runtime.scratch import materialize
from marketpanel.runtime.threads import run_concurrently

IS_EXAMPLE = "status = 'override'"
FOLDS = 4

# A word is a stop word if it is at least this many times as frequent as the string's rarest word.
STOP_WORD_FACTOR = 3

# Similarity features, each ranging from 0 (nothing in common) to 1 (identical).
FEATURES = (
    "key_closeness",
    "core_closeness",
    "trigram_share",
    "name_covered",
    "label_covered",
)


def cross_validated_matches(resolution: DataFrame, register: DataFrame) -> DataFrame:
    """Return each manually mapped name with its curated key and its out-of-fold prediction."""
    return _predict_matches(resolution, register, IS_EXAMPLE).selectExpr(
        "source_name", "iso3 AS curated_iso3", "suggested_iso3", "confidence"
    )


def propose_matches(resolution: DataFrame, register: DataFrame) -> DataFrame:
    """Return each name that fails resolution with the model's suggested key, if any."""
    proposals = _predict_matches(resolution, register, FAILS_RESOLUTION)
    return proposals.select("source_name", "suggested_iso3", "confidence")


def _predict_matches(
    resolution: DataFrame, register: DataFrame, predicate: str
) -> DataFrame:
    """Return the names that satisfy ``predicate``, each with its highest-scoring candidate.

    Names are hashed into folds by match key, and each fold is scored by a model trained only on
    the other folds, so a name's own mapping rule never leaks into its prediction.
    """
    spark = resolution.sparkSession
    all_names, labels = run_concurrently(
        spark,
        lambda: materialize(_with_match_key(resolution, "source_name")),
        lambda: materialize(_get_register_labels(register)),
    )
    cores = materialize(
        extract_core_names(
            all_names.select("match_key").union(labels.select("match_key"))
        )
    )
    fold_expr = f"int(pmod(xxhash64(match_key), {FOLDS})) AS fold"
    names = all_names.filter(f"{IS_EXAMPLE} OR {predicate}").selectExpr("*", fold_expr)
    pairs = materialize(
        names.join(_generate_candidates(names, labels, cores), "match_key")
    )

    training_sets = (
        pairs.filter(f"{IS_EXAMPLE} AND fold <> {held_out}")
        for held_out in range(FOLDS)
    )
    log_odds = run_concurrently(
        spark, *(partial(_fit_match_model, examples) for examples in training_sets)
    )
    confidence_expr = (
        f"1 / (1 + exp(-array({', '.join(log_odds)})[fold])) AS confidence"
    )
    # On identical labels, prefer a key with no exact match, as it is more likely to need a rule.
    exact_matches = all_names.filter("status = 'exact'").selectExpr(
        "iso3 suggested_iso3", "1 AS is_taken"
    )
    scored = pairs.selectExpr("source_name", "suggested_iso3", confidence_expr)
    scored = lookup_join(scored, exact_matches.distinct(), "suggested_iso3", "left")
    best_matches = dedupe_first(
        scored, ["source_name"], "struct(-confidence, is_taken, suggested_iso3)"
    )
    return names.filter(predicate).join(best_matches, "source_name", "left")


def _with_match_key(df: DataFrame, text_col: str) -> DataFrame:
    """Add ``match_key``, falling back to the original script for text that has no ASCII key."""
    fallback_key = F.expr(
        rf"nullif(trim(regexp_replace(lower({text_col}), r'[^\pL\pN]+', ' ')), '')"
    )
    return df.withColumn("match_key", F.coalesce(match_key(text_col), fallback_key))


def _get_register_labels(register: DataFrame) -> DataFrame:
    """Return distinct (``match_key``, ``iso3``) pairs, using the ISO code for missing labels."""
    keyed = _with_match_key(register.filter("iso3 <> ''"), "country_name")
    return keyed.selectExpr(
        "coalesce(match_key, lower(iso3)) AS match_key", "iso3"
    ).distinct()


def extract_core_names(keys: DataFrame) -> DataFrame:
    """Return each distinct ``match_key`` with its longest rare word as ``core``."""
    tokens = keys.dropna().distinct().withColumn("word", F.explode(words("match_key")))
    rare_words = (
        f"filter(words, w -> w.count < {STOP_WORD_FACTOR} * array_min(words.count))"
    )
    return (
        lookup_join(tokens, tokens.groupBy("word").count(), "word")
        .groupBy("match_key")
        .agg(F.expr("collect_list(struct(length(word), word, count)) AS words"))
        .selectExpr("match_key", f"array_max({rare_words}).word AS core")
    )


def _generate_candidates(
    names: DataFrame, labels: DataFrame, cores: DataFrame
) -> DataFrame:
    """Return candidates for each name's ``match_key``, with ``suggested_iso3`` and features."""

    def get_key_variants(df: DataFrame) -> DataFrame:
        return cores.join(df, "match_key", "left_semi").selectExpr(
            "match_key AS whole",
            "explode(array_distinct(array(match_key, core))) AS match_key",
        )

    def get_distinct_keys(df: DataFrame) -> DataFrame:
        return materialize(df.select("match_key").dropna().distinct())

    def match_by_edit_distance() -> DataFrame:
        name_variants = get_key_variants(names)
        label_variants = get_key_variants(labels)
        return (
            within_two_edits(
                get_distinct_keys(name_variants), get_distinct_keys(label_variants)
            )
            .join(name_variants.toDF("name_key", "key"), "key")
            .join(label_variants.toDF("label_key", "other_key"), "other_key")
        )

    def match_by_token_overlap() -> DataFrame:
        key_dfs = get_distinct_keys(names), get_distinct_keys(labels)
        matches = union_all(
            [similar_trigrams(*key_dfs), containing_all_words(*key_dfs)]
        )
        return matches.selectExpr("key AS name_key", "other_key AS label_key")

    pairs = (
        union_all(
            run_concurrently(
                cores.sparkSession, match_by_edit_distance, match_by_token_overlap
            )
        )
        .select("name_key", "label_key")
        .distinct()
        .join(cores.toDF("name_key", "name_core"), "name_key")
        .join(cores.toDF("label_key", "label_core"), "label_key")
        .join(labels.toDF("label_key", "suggested_iso3"), "label_key")
    )
    return _with_features(pairs).selectExpr(
        "name_key AS match_key", "suggested_iso3", *FEATURES
    )


def _with_features(pairs: DataFrame) -> DataFrame:
    def edit_similarity(suffix: str) -> Column:
        distance = f"levenshtein(name_{suffix}, label_{suffix}, {MAX_EDIT_DISTANCE})"
        return F.expr(
            f"if({distance} < 0, 0, 1 - {distance} / {MAX_EDIT_DISTANCE + 1})"
        )

    token_columns = {
        "name_words": words("name_key"),
        "label_words": words("label_key"),
        "name_grams": trigrams("name_key"),
        "label_grams": trigrams("label_key"),
    }
    word_overlap = "size(array_intersect(name_words, label_words))"
    features = {
        "key_closeness": edit_similarity("key"),
        "core_closeness": edit_similarity("core"),
        "trigram_share": jaccard("name_grams", "label_grams"),
        "name_covered": F.expr(f"{word_overlap} / size(name_words)"),
        "label_covered": F.expr(f"{word_overlap} / size(label_words)"),
    }
    return pairs.withColumns(token_columns).withColumns(features).fillna(0, FEATURES)


def _fit_match_model(pairs: DataFrame) -> str:
    """Fit the classifier and return SQL for the log-odds that a candidate is the curated match.

    One perfect match and one complete mismatch act as a prior, so fitting works without examples.
    """
    examples = pairs.selectExpr(*FEATURES, "double(suggested_iso3 = iso3) AS is_right")
    prior = pairs.sparkSession.range(0, 2, 1, 1).selectExpr(
        *["double(id)"] * len(examples.columns)
    )
    estimator = LogisticRegression(regParam=0.01, tol=1e-4)
    return fit_linear(estimator, examples.union(prior), FEATURES, "is_right")
