"""Session defaults and the shared work folder."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def get_spark(master: str = "local[*]", shuffle_partitions: int = 8,
              app_name: str = "tempora", extra: dict | None = None) -> SparkSession:
    """Build (or reuse) a session with the settings the jobs expect."""
    builder = SparkSession.builder.master(master).appName(app_name)
    conf = dict(DEFAULT_CONF)
    conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def shared_dir(spark: SparkSession) -> str:
    """Folder shared by all executors, taken from the session's checkpoint dir.

    On a cluster ``spark.checkpoint.dir`` names a shared file system folder and
    is used as is. Only in local mode, where it is unset, a private folder is
    created and registered as the checkpoint dir for the rest of the session.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if current:
        if not sc.getCheckpointDir():
            sc.setCheckpointDir(current)
        return current.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder shared by all executors")
    local = tempfile.mkdtemp(prefix="tempora-")
    sc.setCheckpointDir(local)
    return sc.getCheckpointDir().rstrip("/")


def run_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder name under the shared dir for one run of a job; Spark's writers create it."""
    return f"{shared_dir(spark)}/{name}/{uuid.uuid4().hex}"


_SHIPPED: set[str] = set()


def ship_package(spark: SparkSession) -> None:
    """Make ``tempora`` importable in Python workers (once per SparkContext).

    Grouped-map jobs run functions of this package inside Python workers. The
    package is zipped on the machine that submits the job, and ``addPyFile``
    sends the archive to every executor.
    """
    import zipfile

    sc = spark.sparkContext
    if sc.applicationId in _SHIPPED:
        return
    package = os.path.dirname(os.path.abspath(__file__))
    archive = os.path.join(tempfile.mkdtemp(prefix="tempora-code-"), "tempora.zip")
    with zipfile.ZipFile(archive, "w", zipfile.ZIP_DEFLATED) as zf:
        for root, _, files in os.walk(package):
            for name in files:
                if name.endswith((".py", ".sql")):
                    full = os.path.join(root, name)
                    zf.write(full, os.path.relpath(full, os.path.dirname(package)))
    sc.addPyFile(archive)
    _SHIPPED.add(sc.applicationId)


def cpu_partitions(spark: SparkSession) -> int:
    """Partition count for CPU-heavy grouped maps.

    Adaptive execution merges shuffle partitions that are small in bytes,
    which would put many expensive model fits into one task. Repartitioning
    with an explicit count keeps the work spread; the count follows the
    cluster's parallelism, with about three tasks per core so that the
    uneven sizes of hash buckets even out over the cores.
    """
    sc = spark.sparkContext
    shuffle = int(spark.conf.get("spark.sql.shuffle.partitions", "200"))
    return max(3 * sc.defaultParallelism, shuffle)
