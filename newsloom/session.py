"""Session helpers: recommended settings, shared work folders, lineage cuts."""

from __future__ import annotations

import os
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

# Settings every job here assumes: UTC session clock, adaptive execution with
# skew-join splitting, and Arrow for the few Python stages.
RECOMMENDED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
    # Scan splits and post-shuffle partitions of about 128 MiB: a payload
    # split then holds thousands of bodies and fits an executor core's share
    # of memory; adaptive execution merges smaller shuffle partitions.
    "spark.sql.files.maxPartitionBytes": "128m",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "128m",
}

# Extra settings for a large cluster: a wide initial shuffle that adaptive
# execution coalesces down to the advisory size, so a 100 TB shuffle starts
# with partitions that fit in memory instead of spilling.
CLUSTER_CONF = {
    "spark.sql.shuffle.partitions": "8192",
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "16m",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "512m",
}


def build_session(master: str | None = None, app_name: str = "newsloom",
                  extra_conf: dict | None = None, cluster: bool = False) -> SparkSession:
    """Create (or get) a session with the recommended settings.

    ``cluster=True`` adds :data:`CLUSTER_CONF`; ``extra_conf`` wins over both.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**RECOMMENDED_CONF, **(CLUSTER_CONF if cluster else {}), **(extra_conf or {})}.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    return spark


def ensure_utc(spark: SparkSession) -> None:
    """All timestamps in this library are UTC; pin the session clock."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")


def checkpoint_dir(spark: SparkSession) -> str:
    """Return the cluster's shared checkpoint folder.

    The folder comes from ``spark.checkpoint.dir`` (or an earlier
    ``setCheckpointDir``).  Only a local-mode session without one gets a fresh
    private folder; a cluster session without one is an error, because a
    machine-local folder is not visible to other executors.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        if not sc.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a shared folder before running this job")
        configured = tempfile.mkdtemp(prefix="newsloom-ckpt-")
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir() or configured


def work_dir(spark: SparkSession, name: str) -> str:
    """A new, unique output folder for one job run.

    ``newsloom.output.dir`` names the root when set; otherwise the run goes
    under the shared checkpoint folder.  Each call returns a fresh path, so a
    run never overwrites another run's output.
    """
    root = spark.conf.get("newsloom.output.dir", None) or checkpoint_dir(spark)
    return os.path.join(root.rstrip("/"), "newsloom", f"{name}-{uuid.uuid4().hex[:12]}")


_SHIPPED: set[str] = set()


def ship_package(spark: SparkSession) -> None:
    """Make ``newsloom`` importable on executors (once per application).

    Python stages pickle references to library functions; executors need the
    package.  When it is not deployed with the application (``--py-files``),
    it is zipped on the driver and added with ``addPyFile``.
    """
    import importlib.util
    import zipfile

    sc = spark.sparkContext
    app = sc.applicationId
    if app in _SHIPPED:
        return
    _SHIPPED.add(app)
    if sc.master.startswith("local") and _importable_by_workers():
        return
    pkg_dir = os.path.dirname(os.path.abspath(importlib.util.find_spec("newsloom").origin))
    zpath = os.path.join(tempfile.mkdtemp(prefix="newsloom-pkg-"), "newsloom.zip")
    with zipfile.ZipFile(zpath, "w", zipfile.ZIP_DEFLATED) as zf:
        for root, _, files in os.walk(pkg_dir):
            for f in files:
                if f.endswith(".py") or f.endswith(".sql"):
                    full = os.path.join(root, f)
                    zf.write(full, os.path.relpath(full, os.path.dirname(pkg_dir)))
    sc.addPyFile(zpath)


def _importable_by_workers() -> bool:
    import importlib.util

    spec = importlib.util.find_spec("newsloom")
    if spec is None or spec.origin is None:
        return False
    root = os.path.dirname(os.path.dirname(os.path.abspath(spec.origin)))
    paths = os.environ.get("PYTHONPATH", "").split(os.pathsep)
    return any(os.path.abspath(p) == root for p in paths if p)


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialize ``df`` in the shared checkpoint folder and return it.

    Used where one intermediate feeds several actions, or where a long plan
    should not be re-optimized; the data survives executor loss.
    """
    from pyspark import StorageLevel

    checkpoint_dir(df.sparkSession)
    # A reliable checkpoint writes in a second job after the first one
    # computes the rows; persisting lets that job read them instead of
    # recomputing the whole plan.
    kept = df.persist(StorageLevel.MEMORY_AND_DISK)
    out = kept.checkpoint(eager=True)
    kept.unpersist()
    return out


@contextmanager
def setting(spark: SparkSession, key: str, value: str) -> Iterator[None]:
    """Hold a session setting at ``value`` for a while, then put back what was there."""
    before = spark.conf.get(key, None)
    spark.conf.set(key, value)
    try:
        yield
    finally:
        if before is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, before)


#: Makes Spark delete the shuffle files of a query as soon as the query has ended.
_TIDY = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` as a table in the shared folder and return it as read from there.

    Unlike after :func:`cut_lineage`, the shuffle files behind ``df`` are gone
    afterwards, so that a job of several large shuffles never holds them all.
    """
    spark, path = df.sparkSession, work_dir(df.sparkSession, name)
    with setting(spark, _TIDY, "true"):
        df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)
