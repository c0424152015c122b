"""Where jobs keep outputs, tables and stream checkpoints: the cluster's shared folder.

The folder comes from the session's checkpoint directory
(``spark.checkpoint.dir``), which a cluster points at shared storage.  Only
a local session without that setting gets a fresh temporary folder, since on
a cluster a machine-local folder would not be visible to every executor.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession


class WorkspaceError(RuntimeError):
    """No shared folder is configured for a cluster session."""


def shared_root(spark: SparkSession) -> str:
    sc = spark.sparkContext
    root = sc.getCheckpointDir()
    if root is None:
        configured = sc.getConf().get("spark.checkpoint.dir", None)
        if configured:
            sc.setCheckpointDir(configured)
        elif sc.master.startswith("local"):
            sc.setCheckpointDir(tempfile.mkdtemp(prefix="ledgerlens-"))
        else:
            raise WorkspaceError("set spark.checkpoint.dir to a folder every executor can reach")
        root = sc.getCheckpointDir()
    return root.rstrip("/")


def shared_folder(spark: SparkSession, *parts: str) -> str:
    """A folder under the shared root, for one named job's outputs or state."""
    return "/".join([shared_root(spark), "ledgerlens", *parts])


def fresh_folder(spark: SparkSession, *parts: str) -> str:
    """Like ``shared_folder``, but another folder at each call, so earlier results stay readable."""
    return shared_folder(spark, *parts, uuid.uuid4().hex)
