"""Spark session helpers and the shared working folder.

Jobs that persist intermediate tables (streams, incremental builds, saved models,
lineage cuts) write below the folder the cluster names in ``spark.checkpoint.dir``.
On a cluster that folder must be shared storage; the library never invents a
machine-local folder there.  Only a local-mode session (tests, laptops) without the
setting gets a fresh temporary folder, which is then recorded in the session.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

_CHECKPOINT_KEY = "spark.checkpoint.dir"


def local_session(
    app_name: str = "cartsignal", cores: str = "*", shuffle_partitions: int = 8, checkpoint_dir: str | None = None
) -> SparkSession:
    """A local-mode session configured the way the library is tested.

    ``spark.checkpoint.dir`` is a static setting: it can only be given when the
    session starts, so it is passed here rather than set later.
    """
    builder = SparkSession.builder.master(f"local[{cores}]")
    if checkpoint_dir:
        builder = builder.config(_CHECKPOINT_KEY, checkpoint_dir)
    return (
        builder.appName(app_name)
        .config("spark.ui.enabled", "false")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.driver.memory", "8g")
        .getOrCreate()
    )


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for persisted intermediate data.

    Read from ``spark.checkpoint.dir`` (or a directory set with
    ``SparkContext.setCheckpointDir``).  When unset, a local-mode session gets a
    fresh temporary folder, registered with ``SparkContext.setCheckpointDir``
    (the setting itself is static); any other master raises, because executors
    on different machines could not see a local folder.
    """
    root = spark.conf.get(_CHECKPOINT_KEY, None)
    if not root:
        jdir = spark.sparkContext._jsc.sc().getCheckpointDir()
        root = jdir.get() if jdir.isDefined() else None
    if not root:
        master = spark.sparkContext.master
        if not master.startswith("local"):
            raise RuntimeError(
                "spark.checkpoint.dir is not set: point it at shared storage before running jobs "
                "that persist intermediate data"
            )
        root = tempfile.mkdtemp(prefix="cartsignal-")
    if spark.sparkContext._jsc.sc().getCheckpointDir().isEmpty():
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def fresh_dir(spark: SparkSession, name: str) -> str:
    """A new, unused folder path below the checkpoint root for one run of a job."""
    return f"{checkpoint_root(spark)}/{name}-{uuid.uuid4().hex[:12]}"


def table_path(folder: str, name: str) -> str:
    """Path of one Parquet table inside a folder of tables."""
    return os.path.join(folder, f"{name}.parquet") if "://" not in folder else f"{folder.rstrip('/')}/{name}.parquet"


def read_or_empty(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """The Parquet table in ``path``, or an empty one if nothing was written there yet; any other error is raised."""
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as missing:
        if missing.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema)
