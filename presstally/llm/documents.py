"""Helpers for joining per-document decisions back to the full document rows.

Decisions are computed on narrow tables keyed by document id and text hash. Rows with different
text therefore remain distinct even if they share an id or have a null id.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, struct, xxhash64

from presstally.operators.joins import join_null_safe

DOCUMENT_KEY = ("doc_id", "text_hash")


def document_key() -> list[Column]:
    """Return the column expressions for ``DOCUMENT_KEY``."""
    return [
        col("doc_id").cast("long").alias("doc_id"),
        xxhash64("text").alias("text_hash"),
    ]


def join_decisions(
    docs: DataFrame, decisions: DataFrame, how: str = "left"
) -> DataFrame:
    """Join each document, packed into the struct ``row``, to its single row in ``decisions``.

    Packing avoids name collisions between the caller's columns and the decision columns.
    ``decisions`` is never broadcast: it grows with the corpus, and its arrays expand to many times
    the file size that Spark uses as its estimate. The plan is therefore the same at any scale.
    """
    packed = docs.select(struct("*").alias("row"), *document_key())
    return join_null_safe(packed, decisions.hint("merge"), DOCUMENT_KEY, how)


def unpack_row(packed: DataFrame, updates: dict[str | None, Column]) -> DataFrame:
    """Expand ``row`` into columns, adding or replacing those in ``updates``. Skip a None key."""
    row = col("row")
    for name, value in updates.items():
        if name is not None:
            row = row.withField(name, value)
    return packed.select(row.alias("row")).select("row.*")
