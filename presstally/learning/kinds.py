"""Naive Bayes classification of names as persons, organizations or places by their spelling."""

from __future__ import annotations

from datetime import datetime

from pyspark.ml import Pipeline
from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import HashingTF
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_max,
    array_position,
    coalesce,
    col,
    concat,
    count_if,
    get,
    lit,
    lower,
    right,
    size,
    split,
    substring_index,
    when,
)

from presstally.functions.dates import time_literal
from presstally.functions.folding import normalize_whitespace
from presstally.operators.mentions import mentions, tagged_mentions
from presstally.operators.ranking import TOP_TEN, top_exact
from presstally.workspace import materialize

# Sorted alphabetically; this order breaks ties between tags.
KINDS = ["organization", "person", "place"]

# Feature hashing keeps the model size fixed regardless of vocabulary size.
NUM_HASH_FEATURES = 2**16


def classify_names(articles: DataFrame, cutoff: datetime) -> DataFrame:
    """Return each mentioned name's ``predicted_kind``, training on tags loaded before ``cutoff``.

    ``tagged_kind`` is the name's most frequent tag across all rows, and ``held_out`` is true if
    the name had no tag in the training data.
    """
    tags = materialize(_get_most_frequent_tags(articles, cutoff))
    names = mentions(articles).distinct().join(tags, "name", "left")
    training = tags.filter(col("label").isNotNull())

    # The model's prediction indices cover only the kinds present in the training data.
    training_kinds = [
        KINDS[row.label]
        for row in sorted(training.select("label").distinct().collect())
    ]
    if len(training_kinds) > 1:
        hashing_tf = HashingTF(
            inputCol="clues", outputCol="features", numFeatures=NUM_HASH_FEATURES
        )
        model = Pipeline(stages=[hashing_tf, NaiveBayes()]).fit(
            _add_spelling_features(training)
        )
        predictions = model.transform(_add_spelling_features(names))
    else:
        predictions = names.withColumn("prediction", lit(0))
    return predictions.select(
        "name",
        get(lit(KINDS), "tag").alias("tagged_kind"),
        col("label").isNull().alias("held_out"),
        get(lit(training_kinds or ["person"]), col("prediction").cast("int")).alias(
            "predicted_kind"
        ),
    )


def rank_by_kind(
    counts: DataFrame, classified: DataFrame, k: int = TOP_TEN
) -> DataFrame:
    """Return the top ``k`` names per day and kind, using predictions only for untagged names."""
    kinds = classified.select(
        "name",
        coalesce("tagged_kind", "predicted_kind").alias("kind"),
        col("tagged_kind").isNull().alias("predicted"),
    )
    top_names = top_exact(counts.join(kinds, "name"), ["day", "kind"], k)
    return top_names.select("day", "kind", "name", "predicted", "mentions", "rnk")


def _add_spelling_features(names: DataFrame) -> DataFrame:
    """Add each name's spelling features: its words, word count, first word and suffixes."""
    text, words = col("text"), col("words")
    shape_features = array(
        concat(lit("words "), size(words).cast("string")),
        concat(lit("begins "), substring_index(text, " ", 1)),
        *(concat(lit("ends "), right(text, lit(length))) for length in range(2, 6)),
    )
    return (
        names.withColumn("text", lower(normalize_whitespace(col("name"))))
        .withColumn("words", split(text, " "))
        .withColumn("clues", concat(words, shape_features))
    )


def _get_most_frequent_tags(articles: DataFrame, cutoff: datetime) -> DataFrame:
    """Return the index of each tagged name's most frequent kind.

    ``tag`` is computed over all rows, and ``label`` over rows loaded before ``cutoff``.
    """

    def most_frequent_kind_index(condition: Column) -> Column:
        kind_counts = array(
            *(count_if(condition & (col("kind") == kind)) for kind in KINDS)
        )
        max_count = array_max(kind_counts)
        return when(max_count > 0, array_position(kind_counts, max_count) - 1).cast(
            "int"
        )

    is_training = col("loaded_at") < time_literal(cutoff)
    return (
        tagged_mentions(articles, "loaded_at", kinds=KINDS)
        .groupBy("name")
        .agg(
            most_frequent_kind_index(lit(True)).alias("tag"),
            most_frequent_kind_index(is_training).alias("label"),
        )
    )
