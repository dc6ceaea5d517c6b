"""Spark session settings and the shared work folder used for lineage cuts and outputs."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings that matter for the jobs in this library.  AQE re-plans joins at
# runtime (broadcast only when the measured side is small, split skewed
# partitions), and ANSI mode stays on so bad casts must be written as try_cast.
DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "3",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "64m",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "128m",
    "spark.sql.autoBroadcastJoinThreshold": "32m",
    "spark.sql.files.maxPartitionBytes": "128m",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(master: str | None = None, app_name: str = "scholarmesh",
                  shuffle_partitions: int | None = None, extra: dict | None = None) -> SparkSession:
    """Create or reuse a session with the library's settings.

    On a cluster, leave ``master`` unset and size ``shuffle_partitions`` so a
    partition holds roughly 128 MB of shuffle data.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = dict(DEFAULT_CONF)
    if master and master.startswith("local"):
        conf["spark.driver.memory"] = "16g"
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared checkpoint folder named by the cluster.

    It is read from ``spark.checkpoint.dir`` (or the context's checkpoint dir).
    Only a local session without one gets a fresh temporary folder; a cluster
    session without one is an error, because machine-local folders do not
    survive the loss of an executor.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if current:
        if sc.getCheckpointDir() is None:
            sc.setCheckpointDir(current)
        return sc.getCheckpointDir() or current
    if not _is_local(spark):
        raise RuntimeError("spark.checkpoint.dir must name a shared folder on a cluster")
    folder = tempfile.mkdtemp(prefix="scholarmesh-ckpt-")
    sc.setCheckpointDir(folder)
    return sc.getCheckpointDir() or folder


def work_dir(spark: SparkSession, name: str) -> str:
    """A new, uniquely named folder below the shared checkpoint folder."""
    base = checkpoint_dir(spark).rstrip("/")
    return f"{base}/scholarmesh/{name}-{uuid.uuid4().hex[:12]}"


def output_root(spark: SparkSession) -> str:
    """Where jobs write their output tables.

    ``scholarmesh.output.dir`` wins when set; otherwise a folder below the
    shared checkpoint folder, fixed for the life of the session.
    """
    configured = spark.conf.get("scholarmesh.output.dir", None)
    if configured:
        return configured.rstrip("/")
    root = work_dir(spark, "out")
    spark.conf.set("scholarmesh.output.dir", root)
    return root


def udf_partitions(spark: SparkSession) -> int:
    """Partition count for a Python-UDF stage: at least one per core, and no fewer
    than the configured shuffle partitions."""
    return max(spark.sparkContext.defaultParallelism, int(spark.conf.get("spark.sql.shuffle.partitions")))


def materialize(df, name: str = "stage"):
    """Cut lineage: write ``df`` as a Parquet table below the shared checkpoint
    folder and read it back.

    Used where a plan forks (one intermediate feeding several outputs).  The
    plan runs once (an RDD checkpoint would run it a second time to write it),
    the copy survives executor loss, and later reads prune columns."""
    spark = df.sparkSession
    path = work_dir(spark, name)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


_SHIPPED: set[str] = set()


def ship_package(spark: SparkSession) -> None:
    """Make this package importable by the Python workers of the session.

    The pandas UDFs of the library are resolved by module name on executors, so
    the package is zipped once per Spark application and added with
    ``addPyFile`` (Spark copies it to every executor).  An already importable
    installation makes this a no-op in effect."""
    import zipfile

    sc = spark.sparkContext
    if sc.applicationId in _SHIPPED:
        return
    pkg_dir = os.path.dirname(os.path.abspath(__file__))
    base = os.path.dirname(pkg_dir)
    ckpt = checkpoint_dir(spark)
    folder = local_path(work_dir(spark, "pyfiles")) if is_local_fs(ckpt) else tempfile.mkdtemp(prefix="scholarmesh-")
    os.makedirs(folder, exist_ok=True)
    target = os.path.join(folder, "scholarmesh.zip")
    with zipfile.ZipFile(target, "w", zipfile.ZIP_DEFLATED) as zf:
        for root, _, files in os.walk(pkg_dir):
            for name in files:
                if name.endswith((".py", ".sql")):
                    full = os.path.join(root, name)
                    zf.write(full, os.path.relpath(full, base))
    sc.addPyFile(target)
    _SHIPPED.add(sc.applicationId)


def local_path(path: str) -> str:
    """Strip a ``file:`` scheme for code that must touch the local file system."""
    if path.startswith("file://"):
        return path[len("file://"):]
    if path.startswith("file:"):
        return path[len("file:"):]
    return path


def is_local_fs(path: str) -> bool:
    return "://" not in path or path.startswith("file:")


def ensure_local_dir(path: str) -> None:
    if is_local_fs(path):
        os.makedirs(local_path(path), exist_ok=True)
