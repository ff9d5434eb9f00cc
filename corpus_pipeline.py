"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes ``(spark, docs, sf_dir)``. All but the last preserve the input columns, including
any extra ones, and stages that modify the text recompute ``n_chars``. See each stage's operator
for how it handles null or empty text, null or duplicate ids, duplicate rows and empty tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce

from presstally.llm import queries
from presstally.llm.line_dedup import remove_boilerplate
from presstally.llm.quality import filter_by_quality
from presstally.llm.sentence_dedup import remove_repeated_spans
from presstally.llm.simhash import drop_near_duplicates
from presstally.workspace import materialize, new_folder, scratch


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents rejected by a quality classifier trained on the labels in ``sf_dir``."""
    model = queries.quality_model(docs, queries.read_table(spark, sf_dir, "labels"))
    return filter_by_quality(docs, model, queries.QUALITY_THRESHOLD)


def dedup_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove boilerplate lines shared by many sources. Documents that become empty are kept."""
    return _update_char_count(remove_boilerplate(docs, count_column=None))


def dedup_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop near-duplicate documents, keeping the one with the lowest id in each group."""
    return drop_near_duplicates(docs, queries.SHINGLE_WORDS, queries.MAX_BIT_DISTANCE)


def dedup_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep only the first occurrence of each passage. Documents that become empty are kept."""
    return _update_char_count(remove_repeated_spans(docs, count_column=None))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize the documents and assign each chunk a position in a training sequence."""
    return queries.pack_documents(docs)


STAGES = [
    ("quality_classifier", filter_quality),
    ("line_dedup", dedup_lines),
    ("simhash_near_dedup", dedup_documents),
    ("substring_dedup", dedup_passages),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the stages on the documents in ``sf_dir``, materializing each output as Parquet."""
    docs = queries.read_table(spark, sf_dir, "documents")
    output_dir = new_folder(spark, "corpus")
    with scratch(spark):
        stage_dirs = [*(new_folder(spark, name) for name, _ in STAGES[:-1]), output_dir]
        for (_, stage), stage_dir in zip(STAGES, stage_dirs):
            with scratch(spark):
                docs = materialize(stage(spark, docs, sf_dir), stage_dir)
    return docs


def _update_char_count(docs: DataFrame) -> DataFrame:
    if "n_chars" not in docs.columns:
        return docs
    length = F.length("text").cast(docs.schema["n_chars"].dataType)
    return docs.withColumn("n_chars", coalesce(length, "n_chars"))
