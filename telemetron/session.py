"""Session helpers: where jobs keep checkpoints, state and written outputs.

Jobs never pick a machine-local folder.  They read ``spark.checkpoint.dir``
from the session -- on a cluster that names a shared, fault-tolerant folder --
and create a fresh sub-folder per run under it.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``, else the context's checkpoint folder.

    ``spark.checkpoint.dir`` is fixed when the application starts; an
    application may instead call ``SparkContext.setCheckpointDir``.  Neither
    set is an error.
    """
    root = spark.conf.get(CHECKPOINT_CONF, None) or spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError(
            f"{CHECKPOINT_CONF} is not set; point it at a shared folder the whole cluster can reach"
        )
    return root.rstrip("/")


def fresh_dir(spark: SparkSession, name: str) -> str:
    """A new, unused folder for one run of ``name`` under the checkpoint root."""
    return f"{checkpoint_root(spark)}/{name}-{uuid.uuid4().hex[:12]}"


def qualified_path(spark: SparkSession, path: str) -> str:
    """``path`` with its file system, for readers and writers outside Spark.

    A path without a scheme belongs to the cluster's default file system, which executors can't tell by
    themselves.
    """
    hadoop = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    files = hadoop.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    uri = files.makeQualified(hadoop).toString()
    return "file://" + uri.removeprefix("file:") if uri.startswith("file:/") and not uri.startswith("file://") else uri
