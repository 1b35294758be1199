"""Session helpers: a configured local session and the shared work folder.

Jobs write intermediate and result tables under the folder the cluster names
in ``spark.checkpoint.dir``. That folder must be shared storage on a cluster
(HDFS, S3, ABFS...), so the jobs can survive the loss of an executor and cut
long lineages with written tables instead of node-local state.
"""

from __future__ import annotations

import hashlib
import os
import uuid

from pyspark.sql import SparkSession


def local_session(
    app_name: str = "quarry", cores: str = "*", checkpoint_dir: str | None = None, own_checkpoint_dir: bool = False
) -> SparkSession:
    """A local session with adaptive execution, UTC time and no web UI.

    ``checkpoint_dir`` is only applied when the configuration names none,
    unless ``own_checkpoint_dir`` is set (isolated test or timing runs that
    must not see tables left by earlier runs).
    """
    builder = (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app_name)
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.driver.memory", "8g")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
    )
    if checkpoint_dir and own_checkpoint_dir:
        builder = builder.config("spark.checkpoint.dir", checkpoint_dir)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    if checkpoint_dir and not shared_dir(spark, required=False):
        spark.sparkContext.setCheckpointDir(checkpoint_dir)
    return spark


def shared_dir(spark: SparkSession, required: bool = True) -> str | None:
    """The shared folder named by ``spark.checkpoint.dir`` (or set on the context)."""
    conf_value = spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
    if not conf_value:
        try:
            conf_value = spark.conf.get("spark.checkpoint.dir", None)
        except Exception:
            conf_value = None
    if not conf_value:
        conf_value = spark.sparkContext.getCheckpointDir()
    if not conf_value and required:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at shared storage so jobs can "
            "write their tables and checkpoints there"
        )
    return conf_value


def work_path(spark: SparkSession, data_dir: str, *parts: str) -> str:
    """A stable folder for one job's tables over one input folder.

    The folder name carries a digest of the input folder, so runs over
    different inputs never share tables, while reruns over the same input
    find what earlier runs wrote (which incremental jobs rely on).
    """
    from quarry import __version__

    place = data_dir if "://" in data_dir else os.path.abspath(data_dir)
    digest = hashlib.sha1(f"{place}|{__version__}".encode("utf-8")).hexdigest()[:12]
    base = shared_dir(spark).rstrip("/")
    return "/".join([base, "quarry", digest, *parts])


def fresh_path(spark: SparkSession, *parts: str) -> str:
    """A new, unused folder under the shared folder, for one run's scratch tables."""
    base = shared_dir(spark).rstrip("/")
    return "/".join([base, "quarry", "runs", uuid.uuid4().hex, *parts])


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a path exists on the file system that holds it (local, HDFS, S3...)."""
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    fs = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hadoop_path))
