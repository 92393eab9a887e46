"""Match free-text names to catchments using a model trained on supervisor-confirmed matches.

A partial match score cannot distinguish 'Area 1' from 'Area 10', and fails on 'Facility/Area'. A logistic
regression combines it with other similarity features to score the candidate pairs from the similarity join.
"""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from catchwork.functions.names import facility_of
from catchwork.functions.similarity import edit_score, char_ngrams
from catchwork.functions.text import match_text, or_empty, words
from catchwork.models.training import (
    DECIMALS,
    order_deterministically,
    is_in_split,
    assign_split,
)
from catchwork.operators.keyed import join_lookup, repartition_by_key
from catchwork.operators.name_matching import NAME_KEY, find_plausible_pairs
from catchwork.plans.accounts.matching import (
    CHOICE_KEY,
    candidate_units,
    distinct_choices,
    with_match_keys,
)
from catchwork.plans.hierarchy.catchments import extract_catchments
from catchwork.sinks.tables import OutputFolder
from catchwork.sources.snapshots import load_snapshot
from catchwork.sources.tables import Source, load_table
from catchwork.storage import materialize

REGULARISATION = 1e-3
MAX_ITERATIONS = 30
# Delimiters that users enter between area and facility names, which may come in either order.
PART_SEPARATOR = r"[/,;]| - "


def _area_name() -> Column:
    return match_text(F.substring_index("unit_name", "(", 1))


def generate_candidate_pairs(input_df: DataFrame, choices_df: DataFrame) -> DataFrame:
    """Generate candidates from each full input name and its parts, keeping the best edit `score` per pair.

    Candidates include plausible fuzzy matches and, regardless of district size, exact matches on area name.
    """
    parts = F.array_remove(
        F.transform(F.split(or_empty("org_unit_name"), PART_SEPARATOR), match_text), ""
    )
    variant = F.explode(F.array_prepend(parts, F.col("name")))
    variants_df = materialize(
        input_df.select(
            "scope", F.col("name").alias("typed"), variant.alias("name")
        ).distinct()
    )
    names_df = variants_df.select(NAME_KEY).distinct()
    area_matches_df = choices_df.select(
        "scope", _area_name().alias("name"), "choice"
    ).join(names_df, NAME_KEY, "semi")
    area_matches_df = area_matches_df.withColumn(
        "score", edit_score(F.col("name"), F.col("choice"))
    )
    candidates_df = find_plausible_pairs(names_df, choices_df).unionByName(
        area_matches_df
    )
    pair_key = ["scope", "typed", "choice"]
    by_pair = repartition_by_key(
        candidates_df.join(variants_df, NAME_KEY), *pair_key
    ).groupBy(pair_key)
    return by_pair.agg(F.max("score").alias("score")).withColumnRenamed("typed", "name")


def _overlap_ratio(items: Column, reference: Column) -> Column:
    """Return the fraction of distinct elements in `items` that also appear in `reference`."""
    return F.size(F.array_intersect(items, reference)) / F.greatest(
        F.size(F.array_distinct(items)), F.lit(1)
    )


def _levenshtein_similarity(left: Column, right: Column) -> Column:
    return 1 - F.levenshtein(left, right) / F.greatest(
        F.length(left), F.length(right), F.lit(1)
    )


def add_pair_features(pairs_df: DataFrame) -> DataFrame:
    """Add `likeness`, an array of similarity features (0 to 1) comparing `name` to an 'Area (Facility)' unit name."""

    def trigrams(text: Column | str) -> Column:
        return char_ngrams(F.concat(F.lit(" "), text, F.lit(" ")), 3)

    name, area = F.col("name"), F.col("area")
    tokenized_df = pairs_df.withColumn("area", _area_name()).withColumns(
        {
            "name_grams": trigrams(name),
            "area_grams": trigrams(area),
            "name_words": words(name),
        }
    )
    name_grams = F.col("name_grams")
    name_words = F.col("name_words")
    facility_words = words(match_text(facility_of("unit_name")))
    similarities = F.array(
        F.col("score") / 100,
        F.greatest(
            _levenshtein_similarity(name, area),
            _levenshtein_similarity(name, F.col("choice")),
        ),
        _levenshtein_similarity(name, F.left("choice", F.length(name))),
        _overlap_ratio(name_grams, trigrams("choice")),
        _overlap_ratio(F.col("area_grams"), name_grams),
        _overlap_ratio(name_words, words("choice")),
        _overlap_ratio(words(area), name_words),
        _overlap_ratio(facility_words, name_words),
        _overlap_ratio(F.slice(facility_words, 1, 1), name_words),
        _overlap_ratio(char_ngrams(area, 1), char_ngrams(name, 1)),
    )
    return tokenized_df.select(*pairs_df.columns, similarities.alias("likeness"))


def _fit_and_score(
    pairs_df: DataFrame, confirmed_df: DataFrame, folder: OutputFolder
) -> DataFrame:
    """Fit on the candidate pairs of confirmed names, save the model, and add `log_odds` to all pairs."""
    features_df = pairs_df.withColumn("features", array_to_vector(F.col("likeness")))
    train_df = (
        features_df.join(confirmed_df, NAME_KEY, "semi")
        .join(
            confirmed_df.withColumn("label", F.lit(1.0)), confirmed_df.columns, "left"
        )
        .select(
            *confirmed_df.columns,
            "features",
            F.coalesce("label", F.lit(0.0)).alias("label"),
        )
    )
    train_df = order_deterministically(train_df, *confirmed_df.columns)
    if train_df.select("label").distinct().count() < 2:
        # Training needs both positive and negative examples, so fall back to equal feature weights.
        return pairs_df.withColumn(
            "log_odds",
            F.aggregate("likeness", F.lit(0.0), lambda acc, x: acc + x - 0.5),
        )

    estimator = LogisticRegression(regParam=REGULARISATION, maxIter=MAX_ITERATIONS)
    model_path = folder.publish("model", estimator.fit(train_df).save)
    scored_df = LogisticRegressionModel.load(model_path).transform(features_df)
    return scored_df.select(
        *pairs_df.columns, vector_to_array(F.col("rawPrediction"))[1].alias("log_odds")
    )


def run_unit_matcher(
    spark: SparkSession, roster: Source, org_units: Source, output: str
) -> DataFrame:
    """Train the matcher and write the model, each roster row's most likely catchment, and holdout accuracy."""
    folder = OutputFolder(spark, output)
    catchments_df = extract_catchments(load_snapshot(spark, org_units, "org_units"))
    units_df = materialize(candidate_units(catchments_df, F.col("district")))
    choices_df = distinct_choices(units_df)
    labels_df = units_df.select(
        "scope", F.col("unit_id").alias("confirmed_unit_id"), "choice"
    )
    roster_df = materialize(
        with_match_keys(load_table(spark, roster, "roster_fuzzy"), F.col("district"))
        .join(labels_df, ["scope", "confirmed_unit_id"], "left")
        .withColumn("split", assign_split(F.isnotnull("choice")))
        .select(
            "row_order",
            "split",
            "org_unit_name",
            *NAME_KEY,
            "choice",
            "confirmed_unit_id",
        )
    )

    candidates_df = generate_candidate_pairs(roster_df, choices_df).join(
        choices_df, CHOICE_KEY
    )
    pairs_df = materialize(
        add_pair_features(candidates_df).select(
            *NAME_KEY, "choice", "rank", "unit_id", "likeness"
        )
    )
    confirmed_df = (
        roster_df.where(is_in_split("train")).select(*NAME_KEY, "choice").distinct()
    )

    # A name matches at most one candidate, so normalize over all candidates' odds plus 1 for no match.
    odds = F.exp(F.round("log_odds", DECIMALS))
    best_matches_df = (
        _fit_and_score(pairs_df, confirmed_df, folder)
        .groupBy(NAME_KEY)
        .agg(
            F.min_by("unit_id", F.struct(-odds, "rank", "unit_id")).alias("unit_id"),
            F.round(F.max(odds) / (1 + F.sum(odds)), DECIMALS).alias("confidence"),
        )
    )
    columns = ["row_order", "split", "unit_id", "confidence"]
    predictions_df = folder.write(
        "predictions",
        join_lookup(roster_df, best_matches_df, NAME_KEY).select(
            *columns, "confirmed_unit_id"
        ),
    )
    accuracy = F.avg((F.col("unit_id") == F.col("confirmed_unit_id")).cast("double"))
    holdout_df = predictions_df.where(is_in_split("holdout"))
    folder.write(
        "evaluation",
        holdout_df.agg(F.count("*").alias("holdout_rows"), accuracy.alias("accuracy")),
    )
    return predictions_df.select(columns)
