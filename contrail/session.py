"""Spark session settings and the shared scratch location.

Scratch data (checkpoints, staged batches, stand-in files) always goes under the
folder the cluster names in ``spark.checkpoint.dir``. That folder is shared by all
executors, so work written there survives the loss of any one executor.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings every job relies on. Times in the warehouse carry no zone, so the session
# zone is pinned to UTC to keep zone-less and zoned values from shifting.
SESSION_DEFAULTS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.parquet.filterPushdown": "true",
    "spark.ui.enabled": "false",
}


def build_session(
    app_name: str = "contrail",
    master: str | None = None,
    conf: dict[str, str] | None = None,
    checkpoint_fallback: str | None = None,
) -> SparkSession:
    """Return a session with the settings the jobs expect.

    ``conf`` wins over ``SESSION_DEFAULTS``. The checkpoint folder is the cluster's
    ``spark.checkpoint.dir``; ``checkpoint_fallback`` is used only when that is unset.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in SESSION_DEFAULTS.items():
        builder = builder.config(key, value)
    for key, value in (conf or {}).items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    ensure_checkpoint_dir(spark, checkpoint_fallback)
    return spark


def ensure_checkpoint_dir(spark: SparkSession, fallback: str | None = None) -> str:
    """Return the shared checkpoint folder, registering it with the SparkContext.

    The folder comes from ``spark.checkpoint.dir``. Only when the cluster names none
    is ``fallback`` used; in local mode a fresh temporary folder serves instead, and on
    a cluster a missing setting is an error.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = sc.getConf().get("spark.checkpoint.dir", None) or spark.conf.get(
        "spark.checkpoint.dir", None
    )
    folder = configured or fallback
    if not folder and sc.master.startswith("local"):
        # One machine: its own temporary folder is shared by every task.
        folder = tempfile.mkdtemp(prefix="contrail-checkpoints-")
    if not folder:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; name a folder every executor can reach"
        )
    sc.setCheckpointDir(folder)
    return sc.getCheckpointDir() or folder


def scratch_dir(spark: SparkSession, purpose: str) -> str:
    """Return a new, unique folder path under the shared checkpoint folder.

    Nothing is created here; the first write creates it. Each call gives a fresh
    path, so a run never reads or overwrites another run's scratch data.
    """
    root = ensure_checkpoint_dir(spark)
    return os.path.join(root, f"{purpose}-{uuid.uuid4().hex[:12]}")
