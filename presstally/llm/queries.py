"""Queries that run the operators with production settings on the tables in a data directory.

The directory contains ``documents`` (doc_id, text, source), ``labels`` (doc_id, quality), ``pages``
(page_id, url, html) and ``embeddings`` (vec_id, embedding), each stored as ``<name>.parquet``.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    concat,
    conv,
    crc32,
    lower,
    lpad,
    octet_length,
    translate,
)

from presstally.llm.embedding_dedup import embedding_groups
from presstally.llm.line_dedup import remove_boilerplate
from presstally.llm.packing import pack_pieces
from presstally.llm.quality import (
    QualityModel,
    fit_quality_model,
    compute_text_statistics,
)
from presstally.llm.sentence_dedup import remove_repeated_spans
from presstally.llm.sentence_pieces import encode_n_best
from presstally.llm.simhash import find_simhash_groups
from presstally.llm.tokenizing import tokenize_into_pieces, get_tokenizer_path
from presstally.llm.top_k import top_inner_products
from presstally.llm.warc_reader import list_records, read_records, resolve_revisits
from presstally.llm.warc_writer import write_packages
from presstally.operators.joins import fits_broadcast
from presstally.workspace import materialize, new_folder, scratch

QUALITY_THRESHOLD = 0.3
SHINGLE_WORDS = 3
MAX_BIT_DISTANCE = 3
SEQUENCE_TOKENS = 4_096
END_OF_DOCUMENT_ID = 1
WORD_TOKENIZER = "word_bpe_49k.json"
PIECE_MODEL = "piece_bpe_32k.model"

# The base-32 alphabets used by Spark's conv() and by RFC 4648.
_SPARK_BASE32_ALPHABET = (string.digits + string.ascii_uppercase)[:32]
_RFC_BASE32_ALPHABET = string.ascii_uppercase + "234567"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table, including any extra columns."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write pages to WARC archives with payload deduplication, then read back their metadata."""
    output_dir = new_folder(spark, "archived-pages")
    with scratch(spark):
        pages = read_table(spark, data_dir, "pages")
        packages = write_packages(
            pages, new_folder(spark, "packages"), min_revisit_bytes=0
        )
        records = read_records(list_records(packages)).select(
            "page_id",
            "record_id",
            "record_type",
            "refers_to",
            octet_length("payload").cast("long").alias("payload_bytes"),
            F.sha1("payload").alias("sha1"),
        )
        resolved = resolve_revisits(
            materialize(records), ["payload_bytes", "sha1"]
        ).select(
            "page_id",
            "payload_bytes",
            _sha1_to_base32(col("sha1")).alias("payload_digest"),
            "record_type",
            col("original_page_id").alias("refers_to"),
        )
        return materialize(resolved, output_dir)


def documents_without_boilerplate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove lines that appear in ten or more sources from each document."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text", "source")
    return remove_boilerplate(docs).drop("source")


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hex SimHash and the minimum id in its near-duplicate group."""
    docs = read_table(spark, data_dir, "documents")
    return find_simhash_groups(docs, SHINGLE_WORDS, MAX_BIT_DISTANCE).select(
        "doc_id",
        lpad(lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"),
        "component_id",
    )


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten other embeddings by inner product for every hundredth ``vec_id``."""
    embeddings = read_table(spark, data_dir, "embeddings")
    return top_inner_products(embeddings, col("vec_id") % 100 == 0, k=10, scale=1_024)


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack documents into 4,096-token sequences and return the position of each piece."""
    return pack_documents(read_table(spark, data_dir, "documents"))


def near_duplicate_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each embedding's links at cosine similarity >= 0.9 and its group's minimum id."""
    return embedding_groups(read_table(spark, data_dir, "embeddings"), threshold=0.9)


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document with a quality model trained with 20% of documents held out."""
    docs = read_table(spark, data_dir, "documents")
    features, model = learn_quality(docs, read_table(spark, data_dir, "labels"))
    scored = features.select(
        "doc_id", _is_held_out(), model.score(spark).alias("score")
    )
    return scored.withColumn(
        "predicted", (col("score") >= QUALITY_THRESHOLD).cast("int")
    )


def documents_without_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove duplicate sentence spans from the documents, keeping the first occurrence."""
    return remove_repeated_spans(
        read_table(spark, data_dir, "documents").select("doc_id", "text")
    )


def document_segmentations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the four best segmentations of each text and whether each one round-trips."""
    return encode_n_best(
        read_table(spark, data_dir, "documents"), get_tokenizer_path(PIECE_MODEL), 4
    )


def learn_quality(docs: DataFrame, labels: DataFrame) -> tuple[DataFrame, QualityModel]:
    """Return the materialized statistics of ``docs`` and a model fitted on the training split."""
    features = materialize(
        docs.select("doc_id", compute_text_statistics(docs.sparkSession))
    )
    return features, fit_quality_model(features, labels.filter(~_is_held_out()))


def quality_model(docs: DataFrame, labels: DataFrame) -> QualityModel:
    """Fit the :func:`learn_quality` model, skipping unlabelled docs if labels can be broadcast."""
    labelled_ids = labels.select("doc_id")
    if fits_broadcast(labelled_ids):
        docs = docs.join(broadcast(labelled_ids), "doc_id", "left_semi")
    with scratch(docs.sparkSession):
        return learn_quality(docs, labels)[1]


def pack_documents(docs: DataFrame) -> DataFrame:
    """Tokenize and pack ``docs``, returning each piece's position and a checksum of its tokens."""
    pieces = tokenize_into_pieces(
        docs,
        get_tokenizer_path(WORD_TOKENIZER),
        SEQUENCE_TOKENS,
        END_OF_DOCUMENT_ID,
        by_word=True,
    )
    return pack_pieces(
        pieces.withColumn("ids_crc32", crc32("ids")).drop("ids"), SEQUENCE_TOKENS
    )


def _is_held_out() -> Column:
    return (crc32(col("doc_id").cast("string").cast("binary")) % 5 == 0).alias(
        "held_out"
    )


def _sha1_to_base32(sha1: Column) -> Column:
    """Convert a hexadecimal SHA-1 digest to base 32, 40 bits at a time."""
    groups = [
        lpad(conv(sha1.substr(pos, 10), 16, 32), 8, "0") for pos in range(1, 41, 10)
    ]
    return translate(concat(*groups), _SPARK_BASE32_ALPHABET, _RFC_BASE32_ALPHABET)
