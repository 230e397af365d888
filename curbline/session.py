"""Spark session setup for the CLI. Library functions use the caller's session instead."""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import SparkSession


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a Spark session. Unspecified settings come from ``spark-submit``."""
    builder = SparkSession.builder.appName("curbline")
    if master:
        builder = builder.master(master)
    # Rule tables expand to hundreds of expressions; recording a Python call site for each one
    # takes longer than analysing the plan.
    builder = builder.config("spark.python.sql.dataFrameDebugging.enabled", "false")
    return builder.config(map=dict(settings or {})).getOrCreate()


@contextmanager
def session_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily override session settings, restoring the original values on exit."""
    original_settings = {key: spark.conf.get(key, None) for key in settings}
    try:
        for key, value in settings.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in original_settings.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)
