"""SparkSession setup for the CLI. Library functions use the caller's session."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import SparkSession

# These settings do not affect job results. Resource sizing is left to spark-submit.
SESSION_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Iterative jobs repeatedly reuse the same few hundred generated classes.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Apply the window group limit before the shuffle even for large top-k limits.
    "spark.sql.optimizer.windowGroupLimitThreshold": "1000000",
}


def open_session(
    app_name: str, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession, with ``settings`` overriding the defaults."""
    builder = SparkSession.builder.appName(app_name)
    return builder.config(map={**SESSION_SETTINGS, **(settings or {})}).getOrCreate()
