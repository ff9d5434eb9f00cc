"""News beats: clusters of names whose articles have similar themes."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import Normalizer
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    count_if,
    desc,
    explode,
    from_json,
    lit,
    posexplode,
    sort_array,
    struct,
    to_json,
)
from pyspark.sql.types import StructType

from presstally.functions.fields import distinct_themes
from presstally.functions.names import name_set
from presstally.operators.joins import join_lookup
from presstally.operators.mentions import filter_with_names
from presstally.operators.sequences import number_rows
from presstally.workspace import materialize


@dataclass(frozen=True)
class BeatClusters:
    """The result of :func:`cluster_beats`.

    Attributes:
        names: each ``name``, its themed article count ``name_rows``, and its ``beat``.
        axes: the feature index (``axis``) of each ``theme`` of those names, most frequent first.
        centres: one centroid (mean theme profile) per beat.
    """

    names: DataFrame
    axes: DataFrame
    centres: np.ndarray


def cluster_beats(
    articles: DataFrame, num_beats: int = 12, min_rows: int = 10, seed: int = 0
) -> BeatClusters:
    """Cluster the names in at least ``min_rows`` themed articles by k-means on theme profiles.

    Profiles are sparse vectors with one dimension per theme. The number of beats is capped at
    the number of distinct profiles.
    """
    usage = _count_theme_usage(articles, min_rows)
    theme_totals = usage.groupBy("theme").agg(F.sum("rows").alias("rows"))
    ranked_themes = number_rows(theme_totals, [desc("rows"), "theme"], "place")
    axes = materialize(ranked_themes.select("theme", (col("place") - 1).alias("axis")))
    profiles = materialize(
        _build_theme_profiles(join_lookup(usage, axes, ["theme"]), axes.count())
    )

    distinct_profiles = (
        profiles.select("features").distinct().limit(num_beats).collect()
    )
    if len(distinct_profiles) > 1:
        # Unlike the block solver, the row solver handles fewer than k initial centroids.
        kmeans = KMeans(k=len(distinct_profiles), seed=seed, initSteps=3, solver="row")
        model = kmeans.setPredictionCol("beat").fit(profiles)
        assignments = model.transform(profiles)
        centroids = model.clusterCenters()
    else:
        assignments = profiles.withColumn("beat", lit(0))
        centroids = [row.features.toArray() for row in distinct_profiles]
    names = assignments.select("name", "name_rows", col("beat").cast("long"))
    return BeatClusters(names, axes, np.array(centroids))


def _count_theme_usage(articles: DataFrame, min_rows: int) -> DataFrame:
    """Count articles per frequent ``name`` and ``theme`` (``rows``) and per name (``name_rows``).

    The result is materialized.
    """
    themes = posexplode(distinct_themes(col("themes"))).alias("index", "theme")
    # Each themed article has exactly one theme at index 0, so counting those counts articles.
    usage = (
        filter_with_names(articles)
        .select(explode(name_set(col("allnames"))).alias("name"), "themes")
        .select("name", themes)
        .groupBy("name", "theme")
        .agg(count("*").alias("rows"), count_if(col("index") == 0).alias("firsts"))
    )
    with_totals = usage.withColumn(
        "name_rows", F.sum("firsts").over(Window.partitionBy("name"))
    )
    return materialize(with_totals.filter(col("name_rows") >= min_rows))


def _build_theme_profiles(usage: DataFrame, width: int) -> DataFrame:
    """Build each name's L2-normalized ``features`` vector from its article counts per theme."""
    entries = sort_array(collect_list(struct("axis", "rows")))
    counts = usage.groupBy("name", "name_rows").agg(
        _sparse_vector(width, entries["axis"], entries["rows"]).alias("counts")
    )
    return (
        Normalizer(inputCol="counts", outputCol="features")
        .transform(counts)
        .drop("counts")
    )


def _sparse_vector(size: int, indices: Column, values: Column) -> Column:
    """Build a sparse vector column via JSON, since Spark has no built-in function to create one."""
    fields = {"type": lit(0), "size": lit(size), "indices": indices, "values": values}
    vector = struct(*(value.alias(name) for name, value in fields.items())).alias(
        "vector"
    )
    schema = StructType().add("vector", VectorUDT())
    return from_json(to_json(struct(vector)), schema)["vector"]
