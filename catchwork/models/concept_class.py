"""Predict missing concept classes with a naive Bayes classifier over name and description tokens.

The model is a table of counts per token and class. Scoring joins against it, so the vocabulary is never truncated.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from catchwork.functions.numbers import total
from catchwork.functions.text import is_blank, match_text, strip, words
from catchwork.models.training import DECIMALS, is_in_split, assign_split
from catchwork.operators.keyed import join_lookup
from catchwork.sinks.tables import OutputFolder
from catchwork.sources.tables import Source, load_table
from catchwork.storage import materialize

SMOOTHING = 0.3
# Suffixes such as '-itis' and '-otomy' indicate the class of a clinical term.
SUFFIX_LENGTH = 3


def _extract_tokens() -> Column:
    name_words = words(match_text("concept_name"))
    return F.array_distinct(
        F.concat(
            words(match_text("description")),
            F.transform(name_words, lambda word: F.concat(F.lit("name:"), word)),
            F.transform(
                name_words,
                lambda word: F.concat(
                    F.lit("ending:"), F.right(word, F.lit(SUFFIX_LENGTH))
                ),
            ),
            F.array(F.concat(F.lit("words:"), F.size(name_words))),
        )
    )


def fit_classifier(train_df: DataFrame) -> DataFrame:
    """Count rows per `known_class` and `token`. The empty token holds the total row count for its class."""
    token = F.explode(F.array_append("tokens", "")).alias("token")
    return train_df.select("known_class", token).groupBy("known_class", "token").count()


def predict_classes(df: DataFrame, model_df: DataFrame) -> DataFrame:
    """Add `predicted_class` and its probability, `confidence`. Ties go to the class that sorts first by name."""
    is_token = F.col("token") != ""
    class_counts = sorted(
        model_df.groupBy("known_class")
        .agg(total("count", ~is_token), total("count", is_token))
        .collect()
    )
    # A token's contribution to a class's log-likelihood, relative to a token unseen in that class.
    weight = F.struct("known_class", F.log1p(F.col("count") / SMOOTHING).alias("gain"))
    weights_df = materialize(
        model_df.where(is_token)
        .groupBy("token")
        .agg(F.collect_list(weight).alias("gains"))
    )
    vocab_size = weights_df.count()
    matched_df = join_lookup(
        df.select("row_order", F.explode("tokens").alias("token")),
        weights_df,
        "token",
        "inner",
    )
    row_weights_df = matched_df.groupBy("row_order").agg(
        F.count("*").alias("known_tokens"),
        F.array_sort(F.flatten(F.collect_list("gains"))).alias("gains"),
    )

    def log_likelihood(name: Column, index: Column) -> Column:
        log_prior = F.lit([math.log(row_count) for _, row_count, _ in class_counts])[
            index
        ]
        unseen_log_prob = F.lit(
            [
                -math.log(vocab_size + token_count / SMOOTHING)
                for *_, token_count in class_counts
            ]
        )[index]
        token_weights = F.filter("gains", lambda entry: entry["known_class"] == name)[
            "gain"
        ]
        return log_prior + F.coalesce(
            F.aggregate(
                token_weights,
                F.col("known_tokens") * unseen_log_prob,
                lambda acc, x: acc + x,
            ),
            F.lit(0.0),
        )

    class_names = F.lit([name for name, *_ in class_counts])
    max_score = F.col("best")
    scored_df = df.join(row_weights_df, "row_order", "left").withColumn(
        "scores", F.transform(class_names, log_likelihood)
    )
    softmax_denominator = F.aggregate(
        "scores", F.lit(0.0), lambda acc, score: acc + F.exp(score - max_score)
    )
    return scored_df.withColumn("best", F.array_max("scores")).select(
        *df.columns,
        F.element_at(
            class_names, F.array_position("scores", max_score).cast("int")
        ).alias("predicted_class"),
        F.round(1 / softmax_denominator, DECIMALS).alias("confidence"),
    )


def run_class_prediction(
    spark: SparkSession, concepts: Source, output: str
) -> DataFrame:
    """Train the classifier and write the model, a prediction for every concept, and per-class holdout accuracy."""
    folder = OutputFolder(spark, output)
    features_df = materialize(
        load_table(spark, concepts, "concepts").select(
            "row_order",
            assign_split(~is_blank("concept_class")).alias("split"),
            strip("concept_class").alias("known_class"),
            _extract_tokens().alias("tokens"),
        )
    )
    train_df = features_df.where(is_in_split("train"))
    if train_df.isEmpty():
        scored_df = features_df.withColumns(
            {
                "predicted_class": F.lit(None).cast("string"),
                "confidence": F.lit(None).cast("double"),
            }
        )
    else:
        scored_df = predict_classes(
            features_df, folder.write("model", fit_classifier(train_df))
        )

    predictions_df = folder.write("predictions", scored_df.drop("tokens"))
    accuracy = F.avg((F.col("predicted_class") == F.col("known_class")).cast("double"))
    holdout_by_class = predictions_df.where(is_in_split("holdout")).groupBy(
        "known_class"
    )
    folder.write(
        "evaluation",
        holdout_by_class.agg(
            F.count("*").alias("holdout_rows"), accuracy.alias("accuracy")
        ),
    )
    return predictions_df.drop("known_class")
