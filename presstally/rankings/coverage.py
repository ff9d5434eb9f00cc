"""Media coverage of the top-ranked names: source reach, tone and top articles."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, count_distinct, count_if, desc

from presstally.functions.fields import tone
from presstally.operators.joins import join_null_safe, bloom_prefilter
from presstally.operators.mentions import (
    counts_by_day_key,
    mentions,
    names_per_article,
    with_day_key,
)
from presstally.operators.ranking import TOP_TEN, top_exact, top_with_ties
from presstally.workspace import materialize

_KEY = ["day", "name"]
_DOCUMENT = "documentidentifier"


def rank_by_reach(articles: DataFrame, k: int = TOP_TEN) -> DataFrame:
    """Return the top ``k`` names per day by distinct sources, then documents, then mentions.

    Counting documents for all names would shuffle one URL per mention. Document counts only break
    ties, so a second scan computes them just for names with enough sources to make the top ``k``.
    """
    articles_with_day = with_day_key(articles)
    source_counts = (
        mentions(articles_with_day, "day", "sourcecommonname")
        .groupBy(*_KEY)
        .agg(
            count_distinct("sourcecommonname").alias("sources"),
            count("*").alias("mentions"),
        )
    )
    candidates = materialize(
        top_with_ties(source_counts, ["day"], k, by="sources").drop("rnk")
    )
    document_counts = (
        bloom_prefilter(mentions(articles_with_day, "day", _DOCUMENT), candidates, _KEY)
        .groupBy(*_KEY)
        .agg(count_distinct(_DOCUMENT).alias("documents"))
    )
    reach = join_null_safe(candidates, document_counts, _KEY)
    metrics = ["sources", "documents", "mentions"]
    return top_exact(
        reach.select(*_KEY, *metrics), ["day"], k, [*map(desc, metrics), "name"]
    )


def rank_with_tone(articles: DataFrame, k: int = TOP_TEN) -> DataFrame:
    """Return the top ``k`` names per day with tone metrics that count each article once."""
    articles_with_tone = with_day_key(articles).withColumn("tone", tone(col("v2tone")))
    counts = (
        names_per_article(articles_with_tone, "day", "tone")
        .groupBy(*_KEY)
        .agg(
            F.sum("mentions").alias("mentions"),
            count("tone").alias("toned_rows"),
            avg("tone").alias("mean_tone"),
            count_if(col("tone") < 0).alias("negative_rows"),
        )
    )
    top_names = top_with_ties(counts, ["day"], k)
    return top_names.select(
        *_KEY, "mentions", "rnk", "toned_rows", "mean_tone", "negative_rows"
    )


def find_top_documents(
    articles: DataFrame, k: int = TOP_TEN, max_documents: int = 3
) -> DataFrame:
    """Return up to ``max_documents`` same-day documents per daily top name, by mention count."""
    top_names = materialize(top_with_ties(counts_by_day_key(articles), ["day"], k))
    articles_with_url = with_day_key(articles).filter(col(_DOCUMENT).isNotNull())
    candidates = (
        bloom_prefilter(
            names_per_article(articles_with_url, "day", _DOCUMENT), top_names, _KEY
        )
        .groupBy(*_KEY, _DOCUMENT)
        .agg(F.max("mentions").alias("document_mentions"))
    )
    top_documents = top_exact(
        candidates, _KEY, max_documents, [desc("document_mentions"), _DOCUMENT]
    )
    return join_null_safe(
        top_documents, top_names, _KEY, "left_semi"
    ).withColumnRenamed("rnk", "place")
