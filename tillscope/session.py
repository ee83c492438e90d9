"""Spark session setup and the default configuration for the jobs."""

import os
import re

from pyspark.sql import SparkSession

# Card, product and store keys can be heavily skewed. Adaptive execution splits skewed join
# partitions, but by default only if doing so does not introduce an extra shuffle.
SKEW_SETTINGS = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
}

STARTUP_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # Many jobs share stages, so cache the generated code to compile it only once.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.codegen.useIdInClassName": "false",
}

# Tuned for local mode and megabyte-scale tables: split small files across all cores, keep buffers
# small, and choose broadcast joins from runtime statistics rather than compressed file sizes.
LOCAL_SETTINGS = {
    "spark.driver.memory": "6g",
    "spark.driver.extraJavaOptions": "-Xms2g -XX:+UseParallelGC -XX:ReservedCodeCacheSize=512m",
    "spark.buffer.pageSize": "4m",
    "spark.sql.files.openCostInBytes": "512k",
    "spark.sql.autoBroadcastJoinThreshold": "1m",
    "spark.sql.adaptive.autoBroadcastJoinThreshold": "10m",
}


def configure(spark: SparkSession) -> SparkSession:
    """Enable skew join handling in an existing session without overriding explicit settings."""
    for key, value in SKEW_SETTINGS.items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)
    return spark


def create_sibling_session(spark: SparkSession) -> SparkSession:
    """Create a session with the same catalog and settings but isolated temporary views."""
    new_session = spark.newSession()
    for key, value in spark.conf.getAll.items():
        if new_session.conf.isModifiable(key):
            new_session.conf.set(key, value)
    return new_session


def build_session(
    master: str | None = None, settings: dict[str, str] | None = None
) -> SparkSession:
    """Get or create a session. ``master`` defaults to the one passed to ``spark-submit``."""
    builder = SparkSession.builder.appName("tillscope").config(map=STARTUP_SETTINGS)
    if master:
        builder = builder.master(master)
    if local_match := re.fullmatch(r"local\[(\d+|\*)\]", master or ""):
        cores = os.cpu_count() if local_match[1] == "*" else local_match[1]
        builder = builder.config(map=LOCAL_SETTINGS).config(
            "spark.sql.shuffle.partitions", cores
        )
    return configure(builder.config(map=settings or {}).getOrCreate())
