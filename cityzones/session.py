"""Session helpers: a local session for command-line use and folders for lineage cuts.

Jobs never create their own session; the caller passes one in. Scratch data (checkpoints,
streaming state, stored tables of incremental jobs) goes below the folder the cluster names in
``spark.checkpoint.dir``, which must be shared by all executors.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


def local_session(app_name: str = "cityzones", cores: str = "*",
                  shuffle_partitions: int = 8) -> SparkSession:
    """A local session with adaptive execution on and the web UI off."""
    return (SparkSession.builder.master(f"local[{cores}]").appName(app_name)
            .config("spark.ui.enabled", "false")
            .config("spark.ui.showConsoleProgress", "false")
            .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
            .config("spark.sql.adaptive.enabled", "true")
            .config("spark.sql.adaptive.skewJoin.enabled", "true")
            .getOrCreate())


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder of the session (``spark.checkpoint.dir``)."""
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by all executors")
    return root.rstrip("/")


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Make DataFrame.checkpoint() write below the session's checkpoint folder."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    root = checkpoint_root(spark)
    sc.setCheckpointDir(root)
    return root


def scratch_path(spark: SparkSession, name: str) -> str:
    """A new, unique folder name below the checkpoint folder for one run of job ``name``."""
    return f"{checkpoint_root(spark)}/cityzones/{name}-{uuid.uuid4().hex}"
