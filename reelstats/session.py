"""Where jobs write their tables and checkpoints.

Both locations come from the session, so the same code runs on a laptop and on a cluster:

* tables go under ``spark.reelstats.output.dir`` when set, else under ``spark.sql.warehouse.dir``
  (the cluster's shared table location);
* lineage checkpoints (``DataFrame.checkpoint``) go under ``spark.checkpoint.dir``; when the
  session has none (a bare local session), a folder next to the tables is used and
  registered once;
* a streaming job keeps its progress checkpoint beside its output table.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import SparkSession

OUTPUT_DIR_KEY = "spark.reelstats.output.dir"


def join_path(root: str, *parts: str) -> str:
    return "/".join([root.rstrip("/"), *parts])


def full_path(path: str) -> str:
    """An absolute local path, or a URI as it is."""
    return path.rstrip("/") if "://" in path else os.path.abspath(path)


def output_root(spark: SparkSession) -> str:
    root = spark.conf.get(OUTPUT_DIR_KEY, None)
    if not root:
        root = join_path(spark.conf.get("spark.sql.warehouse.dir"), "reelstats")
    return root


def output_path(spark: SparkSession, name: str, out_dir: str | None = None) -> str:
    return join_path(out_dir or output_root(spark), name)


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder named by the session; registers it for ``checkpoint()``."""
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not root:
        root = join_path(output_root(spark), "_checkpoints")
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(root)
    return root


def scratch_path(spark: SparkSession, name: str) -> str:
    """A fresh folder under the checkpoint root for intermediate tables of one run."""
    return join_path(checkpoint_root(spark), "scratch", f"{name}-{uuid.uuid4().hex}")
