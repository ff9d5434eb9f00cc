"""Prediction of an article's tone from its names, themes and source."""

from __future__ import annotations

from datetime import datetime

from pyspark.ml import Pipeline
from pyspark.ml.feature import HashingTF, Normalizer
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    concat,
    concat_ws,
    count,
    greatest,
    least,
    lit,
    stddev_pop,
    transform,
)

from presstally.functions.dates import time_literal
from presstally.functions.fields import distinct_themes, tone
from presstally.functions.names import name_set

# Feature hashing keeps the model size fixed regardless of the number of names, themes and sources.
HASH_WIDTH = 2**17

# Each coefficient shrinks towards zero as if this many neutral articles had been observed for it.
RIDGE_PRIOR_WEIGHT = 2.0

# Tone is a difference of two percentages. Corrupt values beyond this bound are clipped in training.
MAX_TONE = 100.0


def predict_tone(articles: DataFrame, cutoff: datetime) -> DataFrame:
    """Return ``tone`` and ``predicted_tone`` for rows loaded at or after ``cutoff``.

    The model is a ridge regression trained on the earlier rows. Rows with a null tone are dropped.
    """
    examples = articles.select(
        "gkgrecordid",
        "loaded_at",
        tone(col("v2tone")).alias("tone"),
        _feature_terms().alias("terms"),
    ).filter(col("tone").isNotNull())
    is_training = col("loaded_at") < time_literal(cutoff)
    clipped_tone = greatest(least("tone", lit(MAX_TONE)), lit(-MAX_TONE))
    training = examples.filter(is_training).withColumn("tone", clipped_tone)
    holdout = examples.filter(~is_training)

    row_count, mean, stddev = training.agg(
        count("*"), avg("tone"), stddev_pop("tone")
    ).first()
    if stddev:
        # Spark divides the penalty by the label's standard deviation and the loss by the row count.
        scored = (
            _build_ridge_pipeline(RIDGE_PRIOR_WEIGHT * stddev / row_count)
            .fit(training)
            .transform(holdout)
        )
    else:
        scored = holdout.withColumn("predicted_tone", lit(mean or 0.0))
    return scored.select("gkgrecordid", "loaded_at", "tone", "predicted_tone")


def _feature_terms() -> Column:
    def add_prefix(prefix: str, items: Column) -> Column:
        items_or_empty = coalesce(items, array())
        return transform(items_or_empty, lambda item: concat_ws(":", lit(prefix), item))

    return concat(
        add_prefix("name", name_set(col("allnames"))),
        add_prefix("theme", distinct_themes(col("themes"))),
        add_prefix("source", array("sourcecommonname")),
    )


def _build_ridge_pipeline(reg_param: float) -> Pipeline:
    """Build the ridge regression pipeline.

    Features are L2-normalized so that a long list of terms cannot add up to an extreme tone.
    """
    regression = LinearRegression(
        labelCol="tone",
        predictionCol="predicted_tone",
        regParam=reg_param,
        standardization=False,
        maxIter=25,
    )
    hashing_tf = HashingTF(inputCol="terms", outputCol="counts", numFeatures=HASH_WIDTH)
    normalizer = Normalizer(inputCol="counts", outputCol="features")
    return Pipeline(stages=[hashing_tf, normalizer, regression])
