"""URL classification with allow/block rules, falling back to a model when no rule matches.

The model is a logistic regression on hashed character n-grams of the host and of the path, so it
needs no word list and also catches concatenated words and spelling variants.
"""

from __future__ import annotations

import string
from collections.abc import Sequence
from dataclasses import dataclass
from typing import Literal

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    concat,
    lit,
    regexp_extract,
    regexp_extract_all,
    struct,
    transform,
    translate,
    when,
    xxhash64,
)

from presstally.llm.documents import unpack_row
from presstally.workspace import materialize, scratch

_HOST_AND_PATH = r"://([^/?#]*)([^?#]*)"


@dataclass(frozen=True)
class UrlRule:
    """An allow or block rule for a host and all its subdomains, limited to the prefix ``path``."""

    verdict: Literal["allow", "block"]
    host: str
    path: str = "/"

    def __str__(self) -> str:
        return self.host + self.path

    def fits(self, host: Column, path: Column) -> Column:
        """Return whether the rule matches a lower-case host and a path."""
        return ((host == self.host) | host.endswith(f".{self.host}")) & path.startswith(
            self.path
        )


@dataclass(frozen=True)
class UrlFeatures:
    """Feature hashing settings: the n-gram lengths and the number of hash buckets."""

    gram_lengths: tuple[int, ...] = (3, 4, 5)
    width: int = 2**18

    def add_to(self, parsed_df: DataFrame) -> DataFrame:
        """Add the sparse vector ``features`` to rows with a ``host`` and a ``path``."""
        ngrams = [
            _char_ngrams(col_name, length)
            for col_name in ("host", "path")
            for length in self.gram_lengths
        ]
        hasher = HashingTF(
            inputCol="grams", outputCol="features", numFeatures=self.width, binary=True
        )
        return hasher.transform(parsed_df.withColumn("grams", concat(*ngrams))).drop(
            "grams"
        )


@dataclass(frozen=True)
class UrlModel:
    """A fitted logistic regression, or a constant score if the training data had only one class."""

    features: UrlFeatures
    regression: LogisticRegressionModel | float

    def score(self, parsed_df: DataFrame) -> DataFrame:
        """Add ``block_score``, from 0 to 1, to rows with a ``host`` and a ``path``."""
        if isinstance(self.regression, float):
            return parsed_df.withColumn("block_score", lit(self.regression))
        scored_df = self.regression.transform(self.features.add_to(parsed_df))
        return scored_df.select(
            *parsed_df.columns, vector_to_array("probability")[1].alias("block_score")
        )


def host_and_path(url: Column | str) -> list[Column]:
    """Extract ``host``, with A-Z lower-cased, and ``path`` from after the first ``://``.

    The host ends at ``/``, ``?`` or ``#``, and the path at ``?`` or ``#``. Both are empty for a
    null URL or one without ``://``.
    """
    host, path = (
        coalesce(regexp_extract(url, _HOST_AND_PATH, n), lit("")) for n in (1, 2)
    )
    lowercase_host = translate(host, string.ascii_uppercase, string.ascii_lowercase)
    return [lowercase_host.alias("host"), path.alias("path")]


def fit_url_model(
    examples: DataFrame,
    features: UrlFeatures = UrlFeatures(),
    *,
    penalty: float = 1e-3,
    max_examples: int = 100_000,
) -> UrlModel:
    """Fit the model to rows of ``url`` and the boolean ``blocked``, with an L2 ``penalty``.

    Examples are deduplicated by host, path and label, and unlabelled ones are dropped. The rest
    are sampled by hash to at most ``max_examples``. With no examples, every URL scores 0.
    """
    labelled_df = (
        examples.select(
            *host_and_path("url"), col("blocked").cast("double").alias("label")
        )
        .filter(col("label").isNotNull())
        .distinct()
    )
    with scratch(examples.sparkSession):
        sample_df = materialize(
            labelled_df.orderBy(xxhash64(*labelled_df.columns)).limit(max_examples)
        )
        blocked_fraction = sample_df.agg(avg("label")).first()[0] or 0.0
        if blocked_fraction in (0.0, 1.0):
            return UrlModel(features, blocked_fraction)
        estimator = LogisticRegression(
            regParam=penalty, standardization=False, tol=1e-4
        )
        return UrlModel(features, estimator.fit(features.add_to(sample_df)))


def classify_urls(
    pages: DataFrame,
    model: UrlModel,
    rules: Sequence[UrlRule] = (),
    threshold: float = 0.5,
) -> DataFrame:
    """Add ``host``, ``path``, ``rule``, ``verdict`` and ``block_score`` to rows with a ``url``.

    The longest matching rule applies, and block takes precedence over allow on ties. If no rule
    matches, ``rule`` is null and URLs scoring at least ``threshold`` are blocked. Null, empty and
    malformed URLs get an empty host and path. Rows are classified independently, with no shuffle.
    """
    parsed_df = pages.select(struct("*").alias("row"), *host_and_path("url"))
    host = col("host")
    path = col("path")
    score = col("block_score")
    sorted_rules = sorted(
        rules, key=lambda rule: (-len(str(rule)), rule.verdict != "block")
    )
    rule_names = [when(rule.fits(host, path), str(rule)) for rule in sorted_rules]
    rule_verdicts = [when(rule.fits(host, path), rule.verdict) for rule in sorted_rules]
    return unpack_row(
        model.score(parsed_df),
        {
            "host": host,
            "path": path,
            "rule": coalesce(*rule_names, lit(None).cast("string")),
            "verdict": coalesce(
                *rule_verdicts, when(score >= threshold, "block").otherwise("allow")
            ),
            "block_score": score,
        },
    )


def _char_ngrams(col_name: str, length: int) -> Column:
    """Return character n-grams with boundary markers, prefixed to keep host and path distinct."""
    padded = concat(lit("^"), col_name, lit("$"))
    ngrams = regexp_extract_all(padded, lit(f"(?s)(?=(.{{{length}}}))."), 1)
    return transform(ngrams, lambda ngram: concat(lit(col_name[0]), ngram))
