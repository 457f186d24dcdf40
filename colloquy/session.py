"""Session settings and shared work locations.

Every job pins the session time zone to UTC, because dates, weeks and hours of
forum activity are defined in UTC. Jobs that write intermediate or result tables
place them under the cluster's shared checkpoint folder
(``spark.checkpoint.dir``); a private folder is only created when Spark runs in
local mode and no folder is configured.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def prepare(spark: SparkSession) -> SparkSession:
    """Apply the settings every job relies on: UTC session time zone, a checkpoint folder."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    checkpoint_root(spark)
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and written tables.

    Read from ``spark.checkpoint.dir`` (or the context's checkpoint folder).
    In local mode with neither set, a private folder is made and registered as
    the context's checkpoint folder; on a cluster an unset folder is an error,
    since a machine-local path would not be visible to the executors.
    """
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not root:
        if not (sc.master or "").startswith("local"):
            raise ValueError("set spark.checkpoint.dir to a folder shared by the cluster")
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="colloquy-"))
        root = sc.getCheckpointDir()
    elif sc.getCheckpointDir() is None:
        sc.setCheckpointDir(root)
    return root.rstrip("/")


def fresh_dir(spark: SparkSession, name: str) -> str:
    """A new, unused location under the shared folder for one job run."""
    return f"{checkpoint_root(spark)}/colloquy/{name}-{uuid.uuid4().hex[:12]}"


def materialize(df: DataFrame) -> DataFrame:
    """Checkpoint ``df`` to the shared folder (eagerly), cutting its lineage."""
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)


def discard(df: DataFrame) -> None:
    """Delete the files of a table that ``materialize`` returned; it can't be read afterwards."""
    saved = df._jdf.queryExecution().logical().rdd().getCheckpointFile()
    if saved.isDefined():
        sc = df.sparkSession.sparkContext
        path = sc._jvm.org.apache.hadoop.fs.Path(saved.get())
        path.getFileSystem(sc._jsc.hadoopConfiguration()).delete(path, True)
