"""Session settings the operators rely on.

All day buckets and timestamp texts are UTC, so jobs pin the session time zone.
Adaptive execution stays on so that the one hot run a tenant can produce is
split by the skew-join rule instead of landing in a single task.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import SparkSession

CHECKPOINT_KEY = "spark.checkpoint.dir"


def prepare(spark: SparkSession) -> SparkSession:
    """Pin UTC and make sure adaptive execution and skew splitting are on."""
    conf = spark.conf
    conf.set("spark.sql.session.timeZone", "UTC")
    conf.set("spark.sql.variant.allowDuplicateKeys", "true")  # valid JSON may repeat a key
    conf.set("spark.sql.adaptive.enabled", "true")
    conf.set("spark.sql.adaptive.skewJoin.enabled", "true")
    conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder the cluster names for checkpoints.

    The cluster setting wins. Only when it is unset in local mode (a laptop or a test) is a
    private folder under the system temporary directory taken and registered.
    """
    sc = spark.sparkContext
    configured = spark.conf.get(CHECKPOINT_KEY, None) or sc.getCheckpointDir()
    if configured:
        if sc.getCheckpointDir() is None:
            # Set on the session after the context started: register it for checkpoint().
            sc.setCheckpointDir(configured)
        return configured.rstrip("/")
    if not sc.master.startswith("local"):
        raise ValueError(f"set {CHECKPOINT_KEY} to a folder that all executors share")
    base = os.environ.get("TMPDIR", "/tmp")
    path = os.path.join(base, f"faultline-ckpt-{uuid.uuid4().hex}")
    # The setting itself cannot change at runtime; the context's folder can, and is found next time.
    sc.setCheckpointDir(path)
    return sc.getCheckpointDir().rstrip("/")


def scratch_path(spark: SparkSession, name: str) -> str:
    """A fresh folder under the checkpoint root for one job's outputs."""
    return f"{checkpoint_root(spark)}/{name}-{uuid.uuid4().hex[:12]}"
