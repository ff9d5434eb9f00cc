"""Case, whitespace and Unicode normalization for comparing names."""

import pandas as pd
from pyspark.sql import Column
from pyspark.sql.functions import pandas_udf, regexp_replace, trim


def normalize_whitespace(name: Column) -> Column:
    """Collapse each run of spaces, tabs and non-breaking spaces to one space, then trim."""
    return trim(regexp_replace(name, r"[ \t\xA0]+", " "))


def normalize_case(name: Column) -> Column:
    """Normalize the name to Unicode NFC and lowercase it, preserving accents."""

    # Use a UDF: Spark has no Unicode normalization, and its ``lower`` depends on the JVM locale.
    @pandas_udf("string")
    def to_nfc_lowercase(names: pd.Series) -> pd.Series:
        return names.str.normalize("NFC").str.lower()

    return to_nfc_lowercase(name)
