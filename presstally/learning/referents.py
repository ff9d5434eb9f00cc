"""Entity resolution from written names to *referents*, the people and organizations they denote.

A referent is identified by a full ``name`` and a ``sense``. A name has multiple senses if it is
concentrated in several unrelated news fields (its *home fields*), as when a judge and a footballer
share a name. Each sense is then named after its field's most frequent theme. For all other names,
``sense`` is null.
"""

from __future__ import annotations

import json
from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    broadcast,
    col,
    collect_list,
    explode,
    from_json,
    get,
    lit,
    monotonically_increasing_id,
    size,
    sort_array,
    struct,
    when,
)

from presstally.functions.fields import distinct_themes
from presstally.learning.beats import BeatClusters, cluster_beats
from presstally.learning.short_forms import resolve_short_forms
from presstally.operators.joins import join_lookup
from presstally.operators.mentions import (
    names_per_article,
    aggregate_mentions,
    with_day_key,
    filter_with_names,
)
from presstally.operators.ranking import TOP_TEN, mode_per_key, rank_all, top_with_ties
from presstally.workspace import materialize

REFERENT_KEY = ["name", "sense"]

# Beats whose centroids have at least this cosine similarity are merged into one field.
SAME_FIELD_COSINE = 0.5

# A home field needs at least this many of a name's articles, and its share of them must exceed
# its share of all news by at least this margin. A ratio would rule out the largest fields.
MIN_HOME_FIELD_ARTICLES = 10
MIN_HOME_FIELD_EXCESS = 0.2


def resolve_mentions(
    articles: DataFrame, alias_edits: DataFrame, group: Sequence[str] = ("day",)
) -> DataFrame:
    """Count ``mentions`` per ``day``, ``written_name``, referent and resolution ``basis``.

    An empty ``group`` aggregates across days, which leaves far fewer rows to shuffle.
    """
    mentions = _assign_mention_fields(
        articles, _map_themes_to_fields(cluster_beats(articles))
    )
    group_keys = [*group, "written_name", "name", "basis"]
    resolved = materialize(
        resolve_short_forms(mentions, alias_edits)
        .groupBy(*group_keys, "field")
        .agg(F.sum("mentions").alias("mentions"), F.count("*").alias("articles"))
    )
    homonyms = materialize(_find_homonyms(resolved))
    # Outside a name's home fields, fall back to its most frequent sense.
    is_home_field = array_contains("homes", col("field"))
    sense = when(is_home_field, col("field")).otherwise(get("homes", 0))
    disambiguated = join_lookup(resolved, homonyms, ["name"], "left").withColumn(
        "sense", sense
    )
    return aggregate_mentions(
        disambiguated, *group_keys, "sense", weight=col("mentions")
    )


def rank_referents(resolved: DataFrame) -> DataFrame:
    """Return each written name's referents, with their total mentions and overall rank."""
    weight = col("mentions")
    resolutions = materialize(
        aggregate_mentions(
            resolved, "written_name", *REFERENT_KEY, "basis", weight=weight
        )
    )
    ranked = rank_all(aggregate_mentions(resolutions, *REFERENT_KEY, weight=weight), [])
    totals = materialize(ranked.withColumnRenamed("mentions", "referent_mentions"))
    return join_lookup(resolutions, totals, REFERENT_KEY, null_safe=True)


def rank_daily_referents(resolved: DataFrame, k: int = TOP_TEN) -> DataFrame:
    """Return each day's top ``k`` referents by mentions, including ties."""
    return top_with_ties(
        aggregate_mentions(resolved, "day", *REFERENT_KEY, weight=col("mentions")),
        ["day"],
        k,
    )


def _map_themes_to_fields(beats: BeatClusters) -> DataFrame:
    """Map each ``theme`` to the ``field`` of the beat in which it has the highest weight."""
    if not len(beats.centres):
        return beats.axes.select("theme", lit(None).cast("string").alias("field"))
    unit_centroids = beats.centres / np.linalg.norm(
        beats.centres, axis=1, keepdims=True
    )
    # Drop beats that do not have the highest weight for any theme. They are mixed clusters,
    # possibly of homonyms, and must not link separate fields.
    unit_centroids = unit_centroids[np.unique(unit_centroids.argmax(axis=0))]
    adjacency = unit_centroids @ unit_centroids.T >= SAME_FIELD_COSINE
    field_by_beat = np.linalg.matrix_power(adjacency, len(adjacency)).argmax(axis=1)
    field_by_axis = field_by_beat[unit_centroids.argmax(axis=0)].tolist()

    # Serialize to JSON so that even a very long list is sent to the JVM in one call.
    field_ids = from_json(lit(json.dumps(field_by_axis)), "array<int>")
    with_field_ids = beats.axes.withColumn(
        "number", get(field_ids, col("axis").cast("int"))
    )
    top_theme = F.min(struct("axis", "theme"))["theme"]
    labels = with_field_ids.groupBy("number").agg(top_theme.alias("field"))
    return materialize(
        with_field_ids.join(broadcast(labels), "number").select("theme", "field")
    )


def _assign_mention_fields(articles: DataFrame, theme_fields: DataFrame) -> DataFrame:
    """Return each distinct article's names, with the most frequent ``field`` among its themes."""
    deduplicated = materialize(
        with_day_key(filter_with_names(articles))
        .groupBy("day", "allnames", "themes")
        .agg(F.count("*").alias("copies"))
        .withColumn("article", monotonically_increasing_id())
    )
    themes = deduplicated.select(
        "article", explode(distinct_themes(col("themes"))).alias("theme")
    )
    article_fields = mode_per_key(
        join_lookup(themes, theme_fields, ["theme"]), "article", "field"
    )
    context_columns = ["article", "day", "field"]
    return materialize(
        names_per_article(
            deduplicated.join(article_fields, "article", "left"),
            *context_columns,
            "copies",
        ).select(
            *context_columns,
            col("name").alias("written_name"),
            (col("mentions") * col("copies")).alias("mentions"),
        )
    )


def _find_homonyms(resolved: DataFrame) -> DataFrame:
    """Find names with multiple home fields, listed in ``homes`` by descending article count.

    The number of fields is bounded by the number of beats.
    """
    count = col("articles")
    with_field = resolved.dropna(subset="field")
    usage = materialize(
        with_field.groupBy("name", "field").agg(F.sum(count).alias("articles"))
    )
    total = usage.agg(F.sum(count)).scalar()
    field_shares = usage.groupBy("field").agg(
        (F.sum(count) / total).alias("field_share")
    )
    share = col("share")
    return (
        usage.withColumn("share", count / F.sum(count).over(Window.partitionBy("name")))
        .join(broadcast(field_shares), "field")
        .filter(
            (count >= MIN_HOME_FIELD_ARTICLES)
            & (share - col("field_share") >= MIN_HOME_FIELD_EXCESS)
        )
        .groupBy("name")
        .agg(sort_array(collect_list(struct(-count, "field")))["field"].alias("homes"))
        .filter(size("homes") > 1)
    )
