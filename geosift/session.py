"""Session defaults and shared folders.

Jobs that write intermediate or final tables put them under the folder the
cluster names in ``spark.checkpoint.dir``; that folder is shared by all
executors, so a job survives the loss of any one of them.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import SparkSession

DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(master: str | None = None, shuffle_partitions: int | None = None,
                  app_name: str = "geosift", extra: dict | None = None) -> SparkSession:
    """Create (or reuse) a session with the settings the jobs assume."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = dict(DEFAULT_CONF)
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    On a cluster the setting must name a folder every executor can reach;
    when it is unset there this raises instead of guessing.  In local mode
    (tests, a laptop) an unset setting is replaced by a fresh temporary
    folder, since driver and executors share the machine.
    """
    import tempfile

    sc = spark.sparkContext
    root = sc.getCheckpointDir() or sc.getConf().get("spark.checkpoint.dir", None)
    if not root:
        if not (sc.master == "local" or sc.master.startswith("local[")):
            raise RuntimeError(
                "spark.checkpoint.dir is not set; name a shared folder for job output "
                "(SparkContext.setCheckpointDir or the spark.checkpoint.dir setting)")
        root = tempfile.mkdtemp(prefix="geosift-checkpoints-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(root)
    return root.rstrip("/")


def checkpoint(df):
    """Write ``df`` as a Parquet table in the shared checkpoint folder and continue from it.

    This cuts the lineage like ``DataFrame.checkpoint`` and survives the loss
    of any executor, and the columnar copy is cheaper to write and to read
    back (with column pruning) than serialized checkpoint files.  The table is
    deleted when the application ends.
    """
    spark = df.sparkSession
    path = f"{checkpoint_root(spark)}/geosift/tables/{uuid.uuid4().hex}"
    df.write.mode("error").parquet(path)
    delete_at_exit(spark, path)
    return spark.read.schema(df.schema).parquet(path)


def delete_at_exit(spark: SparkSession, path: str) -> None:
    """Have Hadoop delete an intermediate table of this run when the application ends."""
    folder = spark._jvm.org.apache.hadoop.fs.Path(path)
    folder.getFileSystem(spark._jsc.hadoopConfiguration()).deleteOnExit(folder)


def job_dir(spark: SparkSession, job: str, fresh: bool = True) -> str:
    """A folder for one job's tables under the shared checkpoint folder.

    With ``fresh`` every run gets its own sub-folder, so a rerun never reads or
    overwrites a half-written earlier attempt.
    """
    base = f"{checkpoint_root(spark)}/geosift/{job}"
    return f"{base}/{uuid.uuid4().hex}" if fresh else base


def local_path(path: str) -> str:
    """Strip a ``file:`` scheme so Python code can open a path Spark wrote."""
    if path.startswith("file://"):
        return path[len("file://"):]
    if path.startswith("file:"):
        return path[len("file:"):]
    return path


def ensure_dir(path: str) -> str:
    if "://" not in path or path.startswith("file:"):
        os.makedirs(local_path(path), exist_ok=True)
    return path


_SHIPPED: set = set()


def ship_package(spark: SparkSession | None = None) -> None:
    """Make ``geosift`` importable in Python workers (once per SparkContext).

    Zips the installed package on the driver and hands it to
    ``SparkContext.addPyFile``, which copies it to every executor.  When the
    package is already installed on the workers this is harmless.
    """
    import tempfile
    import zipfile

    spark = spark or SparkSession.getActiveSession()
    if spark is None:
        return
    sc = spark.sparkContext
    key = sc.applicationId
    if key in _SHIPPED:
        return
    pkg_dir = os.path.dirname(os.path.abspath(__file__))
    out = os.path.join(tempfile.mkdtemp(prefix="geosift-pkg-"), "geosift.zip")
    with zipfile.ZipFile(out, "w", zipfile.ZIP_DEFLATED) as zf:
        for root, _, files in os.walk(pkg_dir):
            for f in files:
                if f.endswith(".py") or f.endswith(".sql"):
                    full = os.path.join(root, f)
                    zf.write(full, os.path.relpath(full, os.path.dirname(pkg_dir)))
    sc.addPyFile(out)
    _SHIPPED.add(key)
