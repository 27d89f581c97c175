"""Session settings shared by the jobs."""

from __future__ import annotations

import posixpath
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder the cluster names in ``spark.checkpoint.dir``.

    Streaming checkpoints, incremental-job state and lineage cuts live under
    it, so they survive the loss of any executor.  The setting must be
    provided by the deployment; the library never invents a machine-local
    folder.
    """
    sc = spark.sparkContext
    named = spark.conf.get("spark.checkpoint.dir", None)
    if named and not sc.getCheckpointDir():
        sc.setCheckpointDir(named)
    root = named or sc.getCheckpointDir()
    if root:
        return root
    if not spark.sparkContext.master.startswith("local"):
        raise RuntimeError("spark.checkpoint.dir is not set; point it at a shared folder")
    # A single-machine session has no cluster to share with: a fresh local
    # folder is its shared folder.
    import tempfile

    root = tempfile.mkdtemp(prefix="tessera-checkpoints-")
    spark.sparkContext.setCheckpointDir(root)
    return spark.sparkContext.getCheckpointDir() or root


def fresh_folder(spark: SparkSession, purpose: str) -> str:
    """A new, unused folder name under the checkpoint root for one run."""
    return posixpath.join(checkpoint_root(spark).rstrip("/"), f"{purpose}-{uuid.uuid4().hex}")


def staged(df: DataFrame, purpose: str) -> DataFrame:
    """``df`` computed once, as a table under the checkpoint root, so that Spark knows its size when it joins it."""
    folder = fresh_folder(df.sparkSession, purpose)
    df.write.parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)


def numbered(rows: DataFrame, *order: str) -> DataFrame:
    """``rows`` with a number, ``ordinal``, that rises with the columns ``order``.

    Picking the first or last row per key by such a number keeps Spark's hash
    aggregation, where picking by text needs all rows sorted.
    """
    return staged(rows.orderBy(*order).withColumn("ordinal", F.monotonically_increasing_id()), "numbered")


def qualified_path(spark: SparkSession, path: str) -> str:
    """``path`` with its file system, as Spark itself would resolve it.

    Tasks and commits that write through ``pyarrow.fs`` need it: there a path
    without a scheme would be on each machine's own disk.
    """
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    filesystem = hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration())
    return filesystem.makeQualified(hadoop_path).toString()


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether Spark would find something at ``path``."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()).exists(hadoop_path)
