"""Session helpers: building a session and finding the shared work folder.

Jobs that write files (text outputs, keyed tables, per-round model state,
stream checkpoints) put them under the folder the cluster names in
``spark.checkpoint.dir``.  That folder must be reachable by every executor
(HDFS, S3, a shared mount); a machine-local folder is only acceptable for a
single-machine session, which is why :func:`build_session` sets one only when
the caller has not.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

_PACKAGE_FOLDER = "rateweave"


def build_session(master: str | None = None, app_name: str = "rateweave",
                  shuffle_partitions: int | None = None, checkpoint_dir: str | None = None,
                  extra_conf: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session with adaptive execution and skew handling on.

    Without ``master`` and ``shuffle_partitions``, the session keeps what
    ``spark-submit``, the cluster or an existing session says.
    ``checkpoint_dir`` is used only when the session has no
    ``spark.checkpoint.dir`` yet; on a cluster, configure that setting to a
    shared folder instead of passing a local one here.
    """
    builder = (
        SparkSession.builder.appName(app_name)
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
    )
    if master is not None:
        builder = builder.master(master)
    if shuffle_partitions is not None:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    for key, value in (extra_conf or {}).items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    ensure_checkpoint_dir(spark, checkpoint_dir)
    return spark


def ensure_checkpoint_dir(spark: SparkSession, fallback: str | None = None) -> str:
    """Return the shared work folder, setting one only where none is configured.

    The folder is ``spark.checkpoint.dir`` or, failing that, the checkpoint
    folder already set on the SparkContext.  On a single-machine (``local``)
    session with neither, ``fallback`` (or a fresh temporary folder) becomes
    the context's checkpoint folder.  On a cluster the setting is required.
    """
    current = _configured_dir(spark)
    if current:
        return current
    context = spark.sparkContext
    if fallback is None:
        if not context.master.startswith("local"):
            raise RuntimeError(
                "spark.checkpoint.dir is not set; point it at a folder that every "
                "executor can reach before running rateweave jobs on a cluster")
        fallback = tempfile.mkdtemp(prefix="rateweave-")
    context.setCheckpointDir(fallback)
    return _configured_dir(spark) or fallback.rstrip("/")


def _configured_dir(spark: SparkSession) -> str | None:
    try:
        value = spark.conf.get("spark.checkpoint.dir", None)
    except Exception:
        value = None
    context = spark.sparkContext
    if value:
        if context.getCheckpointDir() is None:
            context.setCheckpointDir(value)
        return value.rstrip("/")
    existing = context.getCheckpointDir()
    return existing.rstrip("/") if existing else None


def fresh_dir(spark: SparkSession, name: str) -> str:
    """A new, not yet existing folder for one run of the job called ``name``."""
    root = ensure_checkpoint_dir(spark)
    return f"{root}/{_PACKAGE_FOLDER}/{name}/{uuid.uuid4().hex}"


def committed(spark: SparkSession, path: str) -> bool:
    """True when a write to ``path`` was completed (its ``_SUCCESS`` marker exists)."""
    try:
        spark.read.text(path + "/_SUCCESS")
        return True
    except Exception as err:
        if "PATH_NOT_FOUND" in str(err):
            return False
        raise


def store(df: DataFrame, name: str) -> DataFrame:
    """Write a result once to a fresh folder below the shared one and return it read back.

    Later actions read the stored rows instead of computing them again.
    """
    path = fresh_dir(df.sparkSession, name) + "/result"
    df.write.mode("errorifexists").parquet(path)
    return df.sparkSession.read.parquet(path)


def ship_with_tasks(module_name: str) -> None:
    """Send a module's functions to Python workers by value.

    Modules holding pandas functions call this at import, so executors need
    only pandas and NumPy, not an installed copy of this package.
    """
    import sys

    from pyspark import cloudpickle

    cloudpickle.register_pickle_by_value(sys.modules[module_name])
