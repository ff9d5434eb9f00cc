"""Entity linking: resolve mentioned names against a registry of people, organizations and places.

A *surface form* is a referent's full name or one of its short forms, and many referents can share
one. Ambiguous forms are resolved from article context: each candidate is scored on its associates
and usual themes that appear in the article. ``basis`` records how a mention was resolved:

``name``      it is the full name of one referent, and a surface form of no other
``context``   one candidate scores higher than all others with that surface form
``open``      the article has no matching context, or the top candidates are tied
``unknown``   no referent has that surface form
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_compact,
    array_distinct,
    bool_or,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    explode,
    inline,
    lit,
    monotonically_increasing_id,
    struct,
    transform,
    when,
)

from presstally.functions.fields import distinct_themes
from presstally.functions.names import name_set
from presstally.operators.joins import join_lookup, bloom_prefilter
from presstally.operators.mentions import (
    names_per_article,
    aggregate_mentions,
    filter_with_names,
)
from presstally.workspace import materialize

# An associate is a stronger signal than a theme, which many related articles share.
ASSOCIATE_POINTS, THEME_POINTS = 3, 1

_MENTION_KEY = ["article", "name"]
_CONTEXT_KEY = ["name", "clue", "points"]


def link_entities(articles: DataFrame, referents: DataFrame) -> DataFrame:
    """Count ``mentions`` by ``name``, ``referent_id`` and ``basis``, each mention exactly once.

    Registry entries that differ only by ID are deduplicated, keeping the lowest ID.
    """
    entries = referents.groupBy(
        "full_name", "short_forms", "associates", "usual_themes"
    )
    all_forms = array_append(coalesce("short_forms", array()), col("full_name"))
    surface_forms = materialize(
        entries.agg(F.min("referent_id").alias("referent_id")).withColumn(
            "name", explode(array_distinct(array_compact(all_forms)))
        )
    )
    is_unique_full_name = (count("*") == 1) & bool_or(col("name") == col("full_name"))
    unambiguous_id = when(is_unique_full_name, F.min("referent_id")).alias(
        "sole_bearer"
    )
    name_lookup = materialize(
        surface_forms.groupBy("name").agg(unambiguous_id, count("*").alias("bearers"))
    )

    distinct_articles = materialize(
        filter_with_names(articles)
        .groupBy("allnames", "themes")
        .agg(count("*").alias("copies"))
        .withColumn("article", monotonically_increasing_id())
    )
    article_names = names_per_article(distinct_articles, "article", "copies")
    mentions = materialize(join_lookup(article_names, name_lookup, ["name"], "left"))
    is_ambiguous = col("bearers").isNotNull() & col("sole_bearer").isNull()
    ambiguous = materialize(mentions.filter(is_ambiguous))
    candidates = bloom_prefilter(surface_forms, ambiguous, ["name"])
    disambiguated = ambiguous.join(
        _disambiguate_by_context(ambiguous, distinct_articles, candidates),
        _MENTION_KEY,
        "left",
    )

    basis = (
        when(col("sole_bearer").isNotNull(), "name")
        .when(col("best_fit").isNotNull(), "context")
        .when(is_ambiguous, "open")
        .otherwise("unknown")
    )
    return aggregate_mentions(
        disambiguated.unionByName(
            mentions.filter(~is_ambiguous), allowMissingColumns=True
        ),
        "name",
        coalesce("sole_bearer", "best_fit").alias("referent_id"),
        basis.alias("basis"),
        weight=col("mentions") * col("copies"),
    )


def _disambiguate_by_context(
    ambiguous: DataFrame, articles: DataFrame, candidates: DataFrame
) -> DataFrame:
    """Return each ambiguous mention's top-scoring candidate as ``best_fit``, or null on a tie.

    The join key includes both the surface form and the context feature, which avoids fanning out
    to the many candidates that share no context with the article.
    """
    candidate_features = inline(
        _context_features(col("associates"), col("usual_themes"))
    )
    is_informative = (col("clue") != col("name")) | (col("points") == THEME_POINTS)
    profiles = materialize(
        candidates.select("name", "referent_id", candidate_features).filter(
            is_informative
        )
    )
    article_features = inline(
        _context_features(name_set(col("allnames")), distinct_themes(col("themes")))
    )
    mention_features = (
        ambiguous.groupBy("article")
        .agg(collect_list("name").alias("names"))
        .join(articles, "article")
        .select("article", "names", article_features)
        .select("article", explode("names").alias("name"), "clue", "points")
    )
    scores = (
        join_lookup(
            materialize(bloom_prefilter(mention_features, profiles, _CONTEXT_KEY)),
            profiles,
            _CONTEXT_KEY,
        )
        .groupBy(*_MENTION_KEY, "referent_id")
        .agg(F.sum("points").alias("score"))
    )
    min_top_id = F.min(struct(-col("score"), "referent_id"))["referent_id"]
    max_top_id = F.max(struct("score", "referent_id"))["referent_id"]
    return scores.groupBy(*_MENTION_KEY).agg(
        when(min_top_id == max_top_id, min_top_id).alias("best_fit")
    )


def _context_features(names: Column, themes: Column) -> Column:
    """Return distinct names and themes as ``(clue, points)``; ``points`` also encodes the type."""

    def to_weighted_features(points: int, values: Column) -> Column:
        distinct_values = array_distinct(array_compact(coalesce(values, array())))
        return transform(
            distinct_values,
            lambda value: struct(value.alias("clue"), lit(points).alias("points")),
        )

    return concat(
        to_weighted_features(ASSOCIATE_POINTS, names),
        to_weighted_features(THEME_POINTS, themes),
    )
