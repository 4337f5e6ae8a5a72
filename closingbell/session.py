"""A SparkSession configured for the jobs in this package."""

from __future__ import annotations

from pyspark.sql import SparkSession

# Settings every job relies on: UTC dates, adaptive execution (runtime join
# strategy, partition coalescing and skew splitting), and no web UI.
DEFAULTS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.ui.enabled": "false",
    # the load plans are wide (many joins over unions); inferring constraints
    # over them costs planning time and memory without pruning anything here
    "spark.sql.constraintPropagation.enabled": "false",
}


def get_session(master: str | None = None, app_name: str = "closingbell", **conf: str) -> SparkSession:
    """Build (or reuse) a session with the package defaults plus ``conf``."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for k, v in {**DEFAULTS, **conf}.items():
        builder = builder.config(k, v)
    return builder.getOrCreate()
