"""Session helpers shared by the jobs and their command-line entry points."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def build_session(app_name: str = "quilha", master: str | None = None) -> SparkSession:
    """Return a session tuned for the jobs in this package.

    On a cluster the master and resources come from ``spark-submit``; locally a
    ``master`` such as ``local[8]`` may be given.  Adaptive execution stays on so
    that shuffle partitions are coalesced, skewed joins are split and small join
    sides are broadcast only after their runtime size has been measured.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    builder = (
        builder.config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.ui.enabled", "false")
    )
    return builder.getOrCreate()


# Private checkpoint folders made for sessions started without ``spark.checkpoint.dir``.
_LOCAL_FOLDERS: dict[str, str] = {}


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared folder for checkpoints, stream progress and intermediate tables.

    The cluster names it in ``spark.checkpoint.dir``; that setting is always
    honoured.  Only when it is unset (a laptop or a test run) is a fresh private
    folder created, once per application, and registered with the context.
    """
    context = spark.sparkContext
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        folder = configured.rstrip("/")
    else:
        if not context.master.startswith("local") or context.master.startswith("local-cluster"):
            raise ValueError("set spark.checkpoint.dir to a folder that the driver and all executors share")
        if context.applicationId not in _LOCAL_FOLDERS:
            _LOCAL_FOLDERS[context.applicationId] = tempfile.mkdtemp(prefix="quilha-checkpoints-")
        folder = _LOCAL_FOLDERS[context.applicationId]
    if context.getCheckpointDir() is None:
        context.setCheckpointDir(folder)
    return folder


def scratch_path(spark: SparkSession, name: str) -> str:
    """A new, unique sub-folder of the shared checkpoint folder for one run."""
    return f"{checkpoint_dir(spark)}/{name}-{uuid.uuid4().hex}"


def stage(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once as Parquet in the shared folder and read it back.

    For intermediate results that several branches of a job read: they are
    computed once, stored columnar, and a lost executor re-reads the files
    instead of recomputing the lineage.
    """
    path = scratch_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)
