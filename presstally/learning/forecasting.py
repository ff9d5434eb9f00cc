"""One-day-ahead forecasts of mention counts and top-ten membership.

Both models use a name's *share* of all mentions, which is robust to quiet weekends, outages and
volume spikes. A day's features come from :func:`_group_history`, so they use only earlier days.
"""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    broadcast,
    ceil,
    coalesce,
    col,
    date_add,
    desc,
    explode,
    lit,
    ln,
    median,
    percentile,
    sequence,
    when,
)

from presstally.operators.mentions import aggregate_mentions
from presstally.operators.ranking import TOP_TEN, top_exact
from presstally.workspace import materialize

LOOKBACK_DAYS = 28

# Exponential decay factor: each day has half the weight of the following day.
DAILY_DECAY = 0.5


def forecast_mentions(
    counts: DataFrame, first_day: date, days: int = 7, names: int = 100
) -> DataFrame:
    """Return actual and predicted mentions of the top ``names`` for ``days`` from ``first_day``.

    ``predicted_mentions`` is the product of the name's recent share, the typical volume for that
    weekday and a persistence factor for how fast attention fades. Name selection and factor
    fitting use only data before ``first_day``.
    """
    counts = materialize(counts)
    volumes = _compute_daily_volumes(counts)
    is_training = col("day") < lit(first_day)
    totals = aggregate_mentions(
        counts.filter(is_training), "name", weight=col("mentions")
    )
    top_names = totals.orderBy(desc("mentions"), "name").limit(names).select("name")
    series = materialize(counts.join(broadcast(top_names), "name"))
    shares = materialize(
        _group_history(series, "name")
        .agg(_decayed_sum("mentions").alias("recent"))
        .join(volumes, "day")
        .withColumn("share", col("recent") / col("recent_volume"))
    )
    training = (
        shares.filter(is_training)
        .join(series, ["day", "name"], "left")
        .fillna({"mentions": 0})
    )
    predicted = _fit_persistence(training) * col("share") * col("usual_volume")

    forecast_dates = [first_day + timedelta(days=offset) for offset in range(days)]
    return (
        series.select("name")
        .distinct()
        .withColumn("day", explode(lit(forecast_dates)))
        .join(series, ["day", "name"], "left")
        .join(shares, ["day", "name"], "left")
        .select("day", "name", "mentions", predicted.alias("predicted_mentions"))
        .fillna(0)
    )


def _fit_persistence(training: DataFrame) -> float:
    """Fit the multiplier on expected mentions that minimizes absolute error (a weighted median)."""
    expected = col("share") * col("volume")
    weighted_median = percentile(col("mentions") / expected, 0.5, ceil(100 * expected))
    factor = training.filter(expected > 0).agg(weighted_median).first()[0]
    return 1.0 if factor is None else factor


def predict_leaders(
    counts: DataFrame,
    first_day: date,
    days: int = 7,
    candidates: int = 50,
    k: int = TOP_TEN,
) -> DataFrame:
    """Predict the ``chance`` that each of the prior day's top ``candidates`` makes the top ``k``.

    Uses logistic regression on rank, shares and previous top-``k`` appearances, trained on data
    before ``first_day``.
    """
    counts = materialize(counts)
    examples = materialize(_build_leader_examples(counts, candidates, k))
    examples = examples.withColumn("features", array_to_vector(col("features")))
    # Exclude days with no news, since their labels carry no information.
    training = examples.filter((col("day") < lit(first_day)) & col("had_news"))

    base_rate = training.agg(avg("label")).first()[0]
    if base_rate in (None, 0, 1):
        probability = k / candidates if base_rate is None else base_rate
        scored = examples.withColumn("chance", lit(float(probability)))
    else:
        model = LogisticRegression(regParam=0.01, maxIter=20).fit(training)
        scored = model.transform(examples).withColumn(
            "chance", vector_to_array("probability")[1]
        )
    last_day = first_day + timedelta(days=days - 1)
    return scored.filter(col("day").between(first_day, last_day)).select(
        "day", "name", (col("label") == 1).alias("in_top_ten"), "chance"
    )


def _build_leader_examples(counts: DataFrame, candidates: int, k: int) -> DataFrame:
    join_keys = ["day", "name"]
    ranks = materialize(top_exact(counts, ["day"], max(candidates, k)).drop("mentions"))
    positive_labels = ranks.filter(col("rnk") <= k).select(
        *join_keys, lit(1.0).alias("label")
    )
    series = counts.join(ranks.select("name").distinct(), "name").join(
        positive_labels, join_keys, "left"
    )
    history = _group_history(series.fillna({"label": 0}), "name").agg(
        F.sum(when(col("age") == 1, col("mentions"))).alias("latest"),
        _decayed_sum("mentions").alias("recent"),
        F.sum("mentions").alias("lasting"),
        _decayed_sum("label").alias("recent_places"),
    )
    log_shares = [
        ln(col(period) / col(f"{period}_volume"))
        for period in ("latest", "recent", "lasting")
    ]
    return (
        ranks.filter(col("rnk") <= candidates)
        .withColumn("day", date_add("day", 1))
        .join(history, join_keys)
        .join(_compute_daily_volumes(counts), "day")
        .join(positive_labels, join_keys, "left")
        .select(
            *join_keys,
            array(ln("rnk"), "recent_places", *log_shares).alias("features"),
            coalesce("label", lit(0.0)).alias("label"),
            col("volume").isNotNull().alias("had_news"),
        )
    )


def _compute_daily_volumes(counts: DataFrame) -> DataFrame:
    """Compute the mention ``volume`` and lookback volumes for each day that has history."""
    totals = counts.groupBy("day").agg(F.sum("mentions").alias("volume"))
    volume, age = col("volume"), col("age")
    same_weekday_volume = when(age.isin(*range(7, LOOKBACK_DAYS + 1, 7)), volume)
    history = _group_history(totals).agg(
        F.sum(when(age == 1, volume)).alias("latest_volume"),
        _decayed_sum("volume").alias("recent_volume"),
        F.sum(volume).alias("lasting_volume"),
        coalesce(median(same_weekday_volume), median(volume)).alias("usual_volume"),
    )
    return materialize(history.join(totals, "day", "left"))


def _group_history(daily: DataFrame, *keys: str) -> GroupedData:
    """Group the rows in the lookback window before each ``day``, adding their ``age`` in days."""
    lagged = daily.withColumn("age", explode(sequence(lit(1), lit(LOOKBACK_DAYS))))
    return lagged.groupBy(date_add("day", col("age")).alias("day"), *keys)


def _decayed_sum(column: str) -> Column:
    return F.sum(col(column) * F.pow(DAILY_DECAY, "age"))
