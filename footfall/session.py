"""Session helpers: building a session and locating shared storage.

Jobs that write tables or cut lineage use, in this order: the table root a
deployment names in ``footfall.output.dir``, the shared folder the cluster
names in ``spark.checkpoint.dir``, or the session's table warehouse
(``spark.sql.warehouse.dir``). Nothing here invents a folder of its own.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

OUTPUT_CONF = "footfall.output.dir"


def build_session(app_name: str = "footfall", master: str | None = None, shuffle_partitions: int | None = None,
                  extra: dict | None = None) -> SparkSession:
    """Create or reuse a session with adaptive execution and the UI off."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = {
        "spark.ui.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.execution.arrow.pyspark.enabled": "true",
    }
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for k, v in conf.items():
        builder = builder.config(k, v)
    return builder.getOrCreate()


def checkpoint_dir(spark: SparkSession) -> str | None:
    """The shared checkpoint folder of the session, or None when unset."""
    d = spark.sparkContext.getCheckpointDir()
    if d:
        return d
    try:
        return spark.conf.get("spark.checkpoint.dir")
    except Exception:
        return None


def output_root(spark: SparkSession) -> str:
    """Root folder for tables written by jobs."""
    try:
        d = spark.conf.get(OUTPUT_CONF)
    except Exception:
        d = None
    if d:
        return d.rstrip("/")
    cp = checkpoint_dir(spark)
    if cp:
        return cp.rstrip("/") + "/footfall-tables"
    return spark.conf.get("spark.sql.warehouse.dir").rstrip("/") + "/footfall"


def table_path(spark: SparkSession, name: str) -> str:
    """Path of a named output table."""
    return f"{output_root(spark)}/{name}"


def scratch_path(spark: SparkSession, name: str) -> str:
    """A fresh, unique folder under the shared checkpoint area for one run."""
    return f"{output_root(spark)}/_scratch/{name}-{uuid.uuid4().hex[:12]}"


def ship_module(module) -> None:
    """Send a module's functions to Python workers by value, so workers need not have it installed.

    Functions defined at module level are normally pickled by reference and
    imported on the worker; registering the module makes Spark pickle them with
    their code instead.
    """
    from pyspark import cloudpickle
    cloudpickle.register_pickle_by_value(module)
