"""Per-article resolution of short forms to full names.

"The Institu." matches hundreds of names, but the alias log can map it to only one. These rules
are applied in priority order, and ``basis`` records which one was used:

``article``    a matching name that occurs in the same article
``field``      the most frequent matching name in the article's news field
``alias``      the news desk's alias log
``frequency``  the most frequent matching name overall
``written``    no rule applies; the name is left unchanged

A prefix match alone is not enough: "Acme Inc." is not "Acme Incubator". ``field`` and
``frequency`` consider only names that complete the truncated word in a way that an article or the
alias log has confirmed for that same short form.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    array_union,
    coalesce,
    col,
    collect_set,
    concat,
    count,
    count_distinct,
    element_at,
    exists,
    explode,
    forall,
    left,
    length,
    lit,
    regexp_extract_all,
    rtrim,
    size,
    split,
    struct,
    substr,
    substring_index,
    transform,
    when,
)

from presstally.functions.folding import normalize_whitespace
from presstally.operators.joins import join_lookup, join_sparse, bloom_prefilter
from presstally.rankings.aliases import resolve_aliases
from presstally.workspace import materialize

# An abbreviation ends in at least this many letters followed by a period.
MIN_STEM_LENGTH = 3

# A leading word counts as a title (e.g. "Minister") if at least this many aliases differ from
# their target only by that word.
MIN_TITLE_ALIASES = 3

# Maps each basis to the column holding its resolved name, in priority order.
_COLUMN_BY_BASIS = {
    "article": "by_article",
    "field": "by_field",
    "alias": "by_alias",
    "frequency": "by_frequency",
    "written": "written_name",
}


def resolve_short_forms(mentions: DataFrame, alias_edits: DataFrame) -> DataFrame:
    """Add the resolved ``name`` and its ``basis`` to each mention.

    ``mentions`` must be materialized and contain ``article``, ``field`` and ``written_name``.
    """
    aliases = resolve_aliases(alias_edits).filter(~col("endless"))
    aliases = aliases.select("alias_name", "final_name").toDF(
        "written_name", "by_alias"
    )
    spellings = materialize(
        mentions.groupBy("written_name", "field")
        .agg(count("*").alias("uses"))
        .join(aliases, "written_name", "left")
    )
    unabbreviated = spellings.filter(~_is_abbreviation()).withColumn(
        "name", coalesce("by_alias", "written_name")
    )
    names = materialize(
        unabbreviated.groupBy("name").agg(F.sum("uses").alias("overall"))
    )
    written_names = spellings.select("written_name").distinct()

    expansions = materialize(
        _find_expansions(written_names, names, _find_titles(alias_edits))
    )
    former_targets = _find_former_targets(alias_edits, aliases).join(names, "name")
    candidates = (
        expansions.drop("word")
        .unionByName(_find_surnames(written_names, names))
        .unionByName(former_targets)
    )
    by_article = materialize(_resolve_by_article(mentions, candidates, unabbreviated))
    evidence = by_article.drop("article").union(aliases).toDF("written_name", "name")
    confirmed = expansions.join(
        evidence.distinct(), ["written_name", "name"], "left_semi"
    )
    expansions = materialize(
        expansions.join(confirmed, ["written_name", "word"], "left_semi")
    )

    candidate_usage = bloom_prefilter(unabbreviated, expansions, ["name"])
    field_counts = candidate_usage.groupBy("name", "field").agg(
        F.sum("uses").alias("in_field")
    )
    field_keys = ["written_name", "field"]
    by_field = _select_most_frequent(
        expansions.join(field_counts, "name"), field_keys, "by_field", "in_field"
    )
    by_frequency = _select_most_frequent(expansions, ["written_name"], "by_frequency")
    fallbacks = materialize(
        spellings.drop("uses")
        .filter(col("by_alias").isNotNull() | _is_abbreviation())
        .join(by_field, field_keys, "left")
        .join(by_frequency, "written_name", "left")
        .dropna(how="all", subset=["by_alias", "by_frequency"])
    )

    enriched = join_sparse(mentions, by_article, ["article", "written_name"])
    enriched = join_lookup(
        enriched, fallbacks, field_keys, "left", null_safe=True, keys_like=mentions
    )
    bases = [
        when(col(column).isNotNull(), basis)
        for basis, column in _COLUMN_BY_BASIS.items()
    ]
    name = coalesce(*_COLUMN_BY_BASIS.values())
    return enriched.select(
        *mentions.columns, name.alias("name"), coalesce(*bases).alias("basis")
    )


def _resolve_by_article(
    mentions: DataFrame, candidates: DataFrame, unabbreviated: DataFrame
) -> DataFrame:
    """Resolve each short form to the most frequent candidate spelled out in the same article."""
    spellings = unabbreviated.select(
        "name", col("written_name").alias("witness")
    ).distinct()
    candidate_pairs = (
        candidates.join(spellings, "name")
        .filter("written_name NOT IN (name, witness)")
        .distinct()
    )
    candidate_pairs = materialize(candidate_pairs)
    join_keys = ["article", "written_name"]
    article_names = mentions.select(*join_keys)
    short_forms = materialize(
        bloom_prefilter(article_names, candidate_pairs, ["written_name"])
    )
    co_mentions = bloom_prefilter(article_names, short_forms, ["article"]).toDF(
        "article", "witness"
    )
    co_mentions = materialize(
        bloom_prefilter(co_mentions, candidate_pairs, ["witness"])
    )
    matches = bloom_prefilter(
        join_lookup(co_mentions, candidate_pairs, ["witness"]), short_forms, join_keys
    )
    return _select_most_frequent(
        matches.join(short_forms, join_keys), join_keys, "by_article"
    )


def _select_most_frequent(
    candidates: DataFrame, keys: list[str], output_column: str, *priority_columns: str
) -> DataFrame:
    sort_keys = [-col(column) for column in (*priority_columns, "overall")]
    return candidates.groupBy(*keys).agg(
        F.min(struct(*sort_keys, "name"))["name"].alias(output_column)
    )


def _is_abbreviation() -> Column:
    name = col("written_name")
    return name.endswith(".") & name.rlike(rf"\pL{{{MIN_STEM_LENGTH}}}\.\z")


def _find_titles(alias_edits: DataFrame) -> DataFrame:
    title = substring_index("alias_name", " ", 1)
    return (
        alias_edits.filter(col("alias_name") == concat(title, lit(" "), "target_name"))
        .groupBy(title.alias("first_word"))
        .agg((count_distinct("alias_name") >= MIN_TITLE_ALIASES).alias("is_title"))
    )


def _find_expansions(
    written_names: DataFrame, names: DataFrame, titles: DataFrame
) -> DataFrame:
    """Match each abbreviation to names where its stem is a prefix of the name or one of its words.

    The stem is the abbreviation without its title and trailing period, and ``word`` is the word of
    the name in which the stem ends. Abbreviations that share a stem can therefore differ only in
    title and whitespace, which avoids a many-to-many join explosion.
    """
    text = normalize_whitespace(rtrim("written_name", lit(".")))
    stem = when(col("is_title"), substr(text, length("first_word") + 2)).otherwise(text)
    abbreviations = written_names.filter(_is_abbreviation()).withColumn(
        "first_word", substring_index(text, " ", 1)
    )
    with_titles = join_lookup(abbreviations, titles, ["first_word"], "left")
    stems = materialize(with_titles.select("written_name", stem.alias("stem")))

    full_name = normalize_whitespace(col("name"))
    stem_lengths = stems.agg(collect_set(length("stem"))).scalar()
    prefixes = (
        names.withColumn(
            "part", explode(array_union(split(full_name, " "), array(full_name)))
        )
        .withColumn("lengths", stem_lengths)
        .withColumn(
            "length", explode(F.filter("lengths", lambda n: n <= length("part")))
        )
        .select("name", "overall", "part", left("part", "length").alias("stem"))
    )
    word = element_at(split("part", " "), size(split("stem", " "))).alias("word")
    return join_lookup(prefixes, stems, ["stem"]).select(
        "written_name", "name", "overall", word
    )


def _find_surnames(written_names: DataFrame, names: DataFrame) -> DataFrame:
    """Match single-word names to longer names that end in that word.

    These are also valid names on their own, so only article context can resolve them.
    """
    last_words = names.withColumn("written_name", substring_index("name", " ", -1))
    single_words = materialize(written_names.filter(~col("written_name").contains(" ")))
    return join_lookup(last_words, single_words, ["written_name"])


def _find_former_targets(alias_edits: DataFrame, aliases: DataFrame) -> DataFrame:
    """Find each active alias's targets since its last withdrawal, keeping those it abbreviates.

    "J Marsh" may still refer to Jo Marsh after being remapped to Jim Marsh. Any other superseded
    mapping was probably a mistake.
    """
    is_withdrawal = col("target_name").isNull() | (
        col("target_name") == col("alias_name")
    )
    last_withdrawals = alias_edits.groupBy(col("alias_name").alias("written_name")).agg(
        F.max(when(is_withdrawal, col("alias_id"))).alias("withdrawal")
    )
    edits_since_withdrawal = join_lookup(
        alias_edits.withColumnRenamed("alias_name", "written_name"),
        last_withdrawals.join(aliases, "written_name", "left_semi"),
        ["written_name"],
    ).filter("withdrawal IS NULL OR alias_id > withdrawal")
    final_names = aliases.withColumnRenamed("written_name", "target_name")
    targets = join_lookup(
        edits_since_withdrawal, final_names, ["target_name"], "left"
    ).select("written_name", coalesce("by_alias", "target_name").alias("name"))
    return targets.filter(_is_short_for(col("written_name"), col("name")))


def _is_short_for(short: Column, full: Column) -> Column:
    """Check whether the words of ``short`` each prefix a word of ``full``, or form its initials."""
    short_words, full_words = (
        regexp_extract_all(name, lit(r"[\pL\pM\pN]+"), 0) for name in (short, full)
    )
    is_prefix_match = forall(
        short_words,
        lambda prefix: exists(full_words, lambda word: word.startswith(prefix)),
    )
    initials = array_join(transform(full_words, lambda word: left(word, lit(1))), "")
    return (size(short_words) > 0) & (
        is_prefix_match | (array_join(short_words, "") == initials)
    )
