"""Spark session settings the jobs are designed for.

The settings matter at scale: adaptive execution re-plans joins and merges
small shuffle partitions at run time, splits skewed join partitions, and
times are zone-less. Existing sessions are only adjusted where a setting is
unset, so a cluster's own configuration wins.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

RECOMMENDED = {
    "spark.ui.enabled": "false",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
}


def build_session(master: str | None = None, app_name: str = "revlens", **conf: str) -> SparkSession:
    """A session with the recommended settings plus ``conf`` (keys with dots as ``spark_sql_x`` are not accepted)."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**RECOMMENDED, **conf}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_dir(spark: SparkSession) -> str | None:
    """The shared checkpoint folder the cluster names in ``spark.checkpoint.dir``, if any."""
    value = spark.conf.get("spark.checkpoint.dir", None)
    if value:
        return value
    return spark.sparkContext.getCheckpointDir()


def state_dir(spark: SparkSession, job: str, source: str) -> str:
    """The folder where ``job`` keeps its progress over ``source``: the same for every run, so that runs resume."""
    base = checkpoint_dir(spark) or spark.conf.get("spark.sql.warehouse.dir")
    return f"{base.rstrip('/')}/revlens-state/{job}/{uuid.uuid5(uuid.NAMESPACE_URL, source).hex}"


def work_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job`` under the shared checkpoint folder.

    Falls back to the warehouse folder when the cluster names no checkpoint
    folder. Each call returns a new folder, so runs never share state.
    """
    base = checkpoint_dir(spark) or spark.conf.get("spark.sql.warehouse.dir")
    return f"{base.rstrip('/')}/revlens-runs/{job}/{uuid.uuid4().hex}"
