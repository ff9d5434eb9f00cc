"""The article schema and helpers for conforming other tables to it."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, format_string, lit, raise_error, when
from pyspark.sql.types import (
    IntegerType,
    IntegralType,
    NullType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

# The fields of a segment line, in feed order.
ARTICLE_FIELDS = (
    "gkgrecordid",
    "pubdate",
    "sourcecollectionidentifier",
    "sourcecommonname",
    "documentidentifier",
    "counts",
    "v2counts",
    "themes",
    "v2themes",
    "locations",
    "v2locations",
    "persons",
    "v2persons",
    "organizations",
    "v2organizations",
    "v2tone",
    "dates",
    "gcam",
    "sharingimage",
    "relatedimages",
    "socialimageembeds",
    "socialvideoembeds",
    "quotations",
    "allnames",
    "amounts",
    "translationinfo",
    "extras",
)

# The only non-string field.
COLLECTION_FIELD = "sourcecollectionidentifier"

ARTICLE_SCHEMA = StructType(
    [
        StructField(name, IntegerType() if name == COLLECTION_FIELD else StringType())
        for name in ARTICLE_FIELDS
    ]
)

# An archive row is an article record plus its ingestion timestamp.
ARCHIVE_SCHEMA = StructType(
    [*ARTICLE_SCHEMA, StructField("loaded_at", TimestampNTZType())]
)

# Every ranking requires these fields.
REQUIRED_FIELDS = ("pubdate", "allnames")

# Maps feed column names to schema field names where they differ by more than case.
FEED_COLUMN_ALIASES = {"date": "pubdate"}


def conform_to_schema(df: DataFrame) -> DataFrame:
    """Conform ``df`` to the article schema by column name, ignoring case and order.

    Missing fields become null and extra columns are dropped. Raises ``ValueError`` if a required
    field is missing, two columns map to the same field, or a column has the wrong type. A wider
    integer column is accepted, and fails the job only if a value overflows.
    """
    source_fields: dict[str, StructField] = {}
    for source_field in df.schema:
        name = FEED_COLUMN_ALIASES.get(
            source_field.name.lower(), source_field.name.lower()
        )
        if name in source_fields:
            raise ValueError(
                f"{source_fields[name].name} and {source_field.name} both stand for {name}"
            )
        if name in ARTICLE_FIELDS:
            source_fields[name] = source_field
    missing = [name for name in REQUIRED_FIELDS if name not in source_fields]
    if missing:
        raise ValueError(f"the table lacks {' and '.join(missing)}")
    return df.select(
        *(
            _conform_column(source_fields.get(field.name), field).alias(field.name)
            for field in ARTICLE_SCHEMA
        )
    )


def _conform_column(source: StructField | None, target: StructField) -> Column:
    if source is None or isinstance(source.dataType, NullType):
        return lit(None).cast(target.dataType)
    value = col(source.name)
    if isinstance(source.dataType, type(target.dataType)):
        return value.cast(target.dataType)
    if isinstance(source.dataType, IntegralType) and isinstance(
        target.dataType, IntegralType
    ):
        narrowed = value.try_cast(target.dataType)
        overflow_error = raise_error(
            format_string(f"%d does not fit {target.name}", value)
        )
        return when(value.isNotNull() & narrowed.isNull(), overflow_error).otherwise(
            narrowed
        )
    raise ValueError(
        f"{source.name} is {source.dataType.simpleString()}, "
        f"but {target.name} must be {target.dataType.simpleString()}"
    )
