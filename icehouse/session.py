"""Spark session settings and the shared folder for written tables."""

from __future__ import annotations

import re
import tempfile
import uuid

from pyspark.sql import SparkSession

# Time zone of the plant; lots are stamped as instants and read in this zone.
PLANT_ZONE = "America/Mexico_City"

_DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    # Streaming state (de-duplication ids, per-quotation changes) grows with
    # the number of keys; RocksDB keeps it off the JVM heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.ui.enabled": "false",
}


def build_session(
    master: str | None = None,
    app_name: str = "icehouse",
    shuffle_partitions: int | None = None,
    conf: dict[str, str] | None = None,
) -> SparkSession:
    """Create (or reuse) a session with UTC session time and AQE switched on.

    On a cluster leave ``master`` unset and size ``shuffle_partitions`` to the
    largest shuffle (about 128-256 MB per partition, so tens of thousands for
    tens of terabytes of lines); adaptive execution coalesces the small
    shuffles of the aggregated stages and splits the partition of the hot
    quotation in joins.  ``spark.sql.files.maxPartitionBytes`` of 256-512 MB
    keeps scan tasks few enough for a thousand executors.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    settings = dict(_DEFAULT_CONF)
    if shuffle_partitions:
        settings["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    settings.update(conf or {})
    for key, value in settings.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared folder for checkpoints and written tables.

    Taken from the session (``spark.checkpoint.dir``), so that tables written
    here survive the loss of an executor and can be read by every node.  Only a
    session whose master is this one process may leave it unset; it gets a new
    temporary folder.
    """
    sc = spark.sparkContext
    path = sc.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if not path and re.fullmatch(r"local(\[.*\])?", sc.master):
        path = tempfile.mkdtemp(prefix="run-")
    if not path:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a shared folder "
            "(for example on HDFS or an object store) before running write jobs"
        )
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(path)
    return path.rstrip("/")


def new_output_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder under the shared folder for one run of ``job``."""
    return f"{shared_dir(spark)}/icehouse/{job}/{uuid.uuid4().hex}"
