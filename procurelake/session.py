"""Session settings and the shared checkpoint folder."""

from __future__ import annotations

import os

from pyspark.sql import SparkSession

# Settings every job relies on: UTC session time (timestamps in the extracts
# carry no zone), adaptive execution for runtime join selection, partition
# coalescing and skew splitting (one vendor or item can hold a large share of
# all lines), and ANSI arithmetic so overflow fails instead of wrapping.
RECOMMENDED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "3",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "64MB",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "64MB",
    "spark.sql.ansi.enabled": "true",
    "spark.sql.parquet.inferTimestampNTZ.enabled": "true",
    "spark.ui.enabled": "false",
}


def build_session(master: str = "local[*]", app_name: str = "procurelake",
                  shuffle_partitions: int = 8, checkpoint_dir: str | None = None,
                  extra_conf: dict[str, str] | None = None) -> SparkSession:
    """A session with the recommended settings (for tests and local runs).

    On a cluster, pass the cluster's own master and settings instead; the
    jobs only need ``spark.checkpoint.dir`` to name a shared folder.
    """
    builder = SparkSession.builder.master(master).appName(app_name)
    conf = dict(RECOMMENDED_CONF)
    conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    if checkpoint_dir:
        conf["spark.checkpoint.dir"] = checkpoint_dir
    conf.update(extra_conf or {})
    for k, v in conf.items():
        builder = builder.config(k, v)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    if checkpoint_dir and not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(checkpoint_dir)
    return spark


_fallback_checkpoint_dir: str | None = None


def use_checkpoint_dir_when_unset(path: str | None) -> None:
    """Name the folder to use when a session has no ``spark.checkpoint.dir``.

    For local runs and tests only; a cluster session names its shared folder
    itself, and that setting always wins.
    """
    global _fallback_checkpoint_dir
    _fallback_checkpoint_dir = path


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """The shared checkpoint folder named by ``spark.checkpoint.dir``.

    Jobs cut long lineage with reliable checkpoints, which must live on
    storage every executor can reach; a machine-local folder would lose data
    with the executor.  The folder comes from the session and is never
    invented here.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    conf_dir = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get(
        "spark.checkpoint.dir", None)
    if sc.master.split("[")[0] == "local":
        conf_dir = conf_dir or _fallback_checkpoint_dir
    if not conf_dir:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; name a shared folder for checkpoints")
    sc.setCheckpointDir(conf_dir)
    return sc.getCheckpointDir()


def ship_package(spark: SparkSession) -> None:
    """Let local Python workers import this package.

    Python functions that run in workers are sent by module name.  A local
    session gets the package's folder as a Spark file, once; on a cluster,
    install the package on the executors or pass it with ``--py-files``.
    """
    sc = spark.sparkContext
    package = os.path.dirname(os.path.abspath(__file__))
    if sc.master.startswith("local[") or sc.master == "local":
        if not any(f.rstrip("/").endswith(package) for f in sc.listFiles):
            sc.addFile(package, recursive=True)
