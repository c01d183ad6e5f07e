"""Session helpers: the settings the jobs rely on, and a shared checkpoint folder."""

from __future__ import annotations

import os
import tempfile

from pyspark.sql import DataFrame, SparkSession

DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
}


def build_session(master: str = "local[*]", partitions: int = 8, app: str = "minequake",
                  extra: dict | None = None) -> SparkSession:
    """Create (or reuse) a session with UTC time, AQE and the UI off.

    On a cluster pass the master of the cluster; ``partitions`` should then be
    sized so one shuffle partition holds a few hundred megabytes.
    """
    builder = SparkSession.builder.master(master).appName(app)
    conf = dict(DEFAULT_CONF)
    conf["spark.sql.shuffle.partitions"] = str(partitions)
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    ship_package(spark)
    return spark


_SHIPPED: set = set()


def ship_package(spark: SparkSession) -> None:
    """Make this package importable in the session's Python workers.

    Grouped-map and Pandas UDF tasks import operator code on the executors; a
    zip of the package is added once per session with ``addPyFile``, which
    distributes it to every executor of a cluster.
    """
    key = id(spark.sparkContext)
    if key in _SHIPPED:
        return
    import shutil
    pkg_dir = os.path.dirname(os.path.abspath(__file__))
    out_dir = tempfile.mkdtemp(prefix="minequake-pkg-")
    archive = shutil.make_archive(os.path.join(out_dir, "minequake"), "zip",
                                  root_dir=os.path.dirname(pkg_dir), base_dir="minequake")
    spark.sparkContext.addPyFile(archive)
    _SHIPPED.add(key)


def checkpoint_dir(spark: SparkSession) -> str:
    """Return the shared checkpoint folder of the cluster.

    The folder comes from ``spark.checkpoint.dir``. Only when the setting is
    absent (a local test session) is a fresh folder under the system temporary
    directory chosen and recorded in the session.
    """
    current = spark.conf.get("spark.checkpoint.dir", None)
    if not current:
        current = spark.sparkContext._jsc.sc().getCheckpointDir()
        current = current.get() if current.isDefined() else None
    if not current:
        current = tempfile.mkdtemp(prefix="minequake-ckpt-")
        spark.conf.set("spark.checkpoint.dir", current)
    spark.sparkContext.setCheckpointDir(current)
    return current


def scratch_path(spark: SparkSession, name: str) -> str:
    """A new path below the shared checkpoint folder for a job's own output."""
    base = checkpoint_dir(spark)
    return os.path.join(base, f"{name}-{os.getpid()}-{next(_COUNTER)}")


def written(df: DataFrame, name: str) -> DataFrame:
    """``df`` stored as a table in the checkpoint folder and read again, so that neither later steps nor lost
    executors compute it anew."""
    path = scratch_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def _counter():
    n = 0
    while True:
        n += 1
        yield n


_COUNTER = _counter()
