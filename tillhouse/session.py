"""Spark session configuration tuned for these jobs. None of the settings affect results."""

from __future__ import annotations

import warnings

from pyspark.sql import SparkSession

# Above this many shuffle partitions Spark reports average block sizes, which hides skew from AQE
# unless this startup setting enables accurate sizes for skewed blocks.
MAX_PARTITIONS_WITH_EXACT_SIZES = 2_000
SKEWED_BLOCKS_SETTING = "spark.shuffle.accurateBlockSkewedFactor"

SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    SKEWED_BLOCKS_SETTING: "5",
    # Capturing the Python call site of every column slows down plan construction.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # One load or micro-batch generates more classes than the 100 that Spark caches by default.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def session_builder(app_name: str = "tillhouse") -> SparkSession.Builder:
    """The master, the memory and `spark.checkpoint.dir` are left to the cluster or the caller."""
    return SparkSession.builder.appName(app_name).config(map=SETTINGS)


def warn_if_skew_undetectable(spark: SparkSession) -> None:
    """Warn if the session configuration prevents AQE from splitting skewed join partitions."""
    get_conf = spark.conf.get
    for flag in ("spark.sql.adaptive.enabled", "spark.sql.adaptive.skewJoin.enabled"):
        if get_conf(flag).lower() != "true":
            warnings.warn(f"hot join keys are split only if {flag} is on", stacklevel=2)
    initial_partitions = get_conf(
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum"
    )
    num_partitions = int(initial_partitions or get_conf("spark.sql.shuffle.partitions"))
    if (
        num_partitions > MAX_PARTITIONS_WITH_EXACT_SIZES
        and float(get_conf(SKEWED_BLOCKS_SETTING, "-1")) <= 0
    ):
        warnings.warn(
            f"hot join keys may go unseen without {SKEWED_BLOCKS_SETTING}", stacklevel=2
        )
