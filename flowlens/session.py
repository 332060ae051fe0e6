"""Spark session settings and the shared folders jobs write to."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings every flowlens job relies on: ANSI semantics stay on (the code uses
# try_cast / try_divide where input may be junk), AQE re-plans joins and
# coalesces shuffle partitions at run time, and the UI stays off.
DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
}


def build_session(master: str | None = None, app: str = "flowlens",
                  shuffle_partitions: int | None = None,
                  extra: dict | None = None) -> SparkSession:
    """Create (or reuse) a session with the defaults above."""
    builder = SparkSession.builder.appName(app)
    if master:
        builder = builder.master(master)
    for k, v in DEFAULT_CONF.items():
        builder = builder.config(k, v)
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    for k, v in (extra or {}).items():
        builder = builder.config(k, v)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def compile_wide_rows(spark: SparkSession) -> None:
    """Let Spark split the code for wide rows into methods that Java compiles.

    Java only interprets methods of more than 8,000 bytes, which makes steps over some
    fifty columns several times slower. A lower limit that the session has is kept.
    """
    limit = "spark.sql.codegen.hugeMethodLimit"
    if int(spark.conf.get(limit)) > 8000:
        spark.conf.set(limit, "8000")


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    A cluster must name a folder every executor can reach. Only a local
    session without the setting gets a fresh private folder of its own.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None) \
        or sc.getConf().get("spark.checkpoint.dir", None)
    if current:
        if not sc.getCheckpointDir():
            sc.setCheckpointDir(current)
        return current.rstrip("/")
    if not _is_local(spark):
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by all executors")
    path = tempfile.mkdtemp(prefix="flowlens-ckpt-")
    sc.setCheckpointDir(path)
    return sc.getCheckpointDir().rstrip("/")


def work_dir(spark: SparkSession) -> str:
    """Folder for tables that jobs store (``flowlens.work.dir`` or under the checkpoint folder)."""
    configured = spark.conf.get("flowlens.work.dir", None)
    if configured:
        return configured.rstrip("/")
    return checkpoint_dir(spark) + "/flowlens"


def scratch_path(spark: SparkSession, name: str) -> str:
    """A new, unique path in the shared folder for one intermediate table."""
    return f"{checkpoint_dir(spark)}/{name}-{uuid.uuid4().hex[:12]}"


def local_path(path: str) -> str:
    """Strip a ``file:`` scheme for local filesystem access."""
    return path[5:] if path.startswith("file:") else path


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a path exists, through Hadoop's file system so any scheme works."""
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(jpath)


def input_fingerprint(spark: SparkSession, path: str) -> str:
    """Short hash of a path with the name, size and modification time of each of its files."""
    import hashlib

    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    found, files = fs.listFiles(jpath, True), []
    while found.hasNext():
        f = found.next()
        files.append(f"{f.getPath().toString()}|{f.getLen()}|{f.getModificationTime()}")
    return hashlib.sha1("\n".join(sorted(files)).encode()).hexdigest()[:16]


def results_dir(spark: SparkSession, table_path: str) -> str:
    """Folder for results computed from one table, apart from those of any other input."""
    return f"{work_dir(spark)}/results/{input_fingerprint(spark, table_path)}"


_SHIPPED: set = set()


def ship_package(spark: SparkSession) -> None:
    """Make ``flowlens`` importable in Python workers (once per application).

    Pandas UDFs defined here refer to flowlens functions, so executors need the
    package; ``addPyFile`` distributes a zip of it with the job.
    """
    import zipfile

    sc = spark.sparkContext
    if sc.applicationId in _SHIPPED:
        return
    import flowlens
    pkg = os.path.dirname(os.path.abspath(flowlens.__file__))
    root = os.path.dirname(pkg)
    out = os.path.join(tempfile.mkdtemp(prefix="flowlens-pkg-"), "flowlens.zip")
    with zipfile.ZipFile(out, "w") as z:
        for folder, _, files in os.walk(pkg):
            for f in files:
                if f.endswith(".py"):
                    full = os.path.join(folder, f)
                    z.write(full, os.path.relpath(full, root))
    sc.addPyFile(out)
    _SHIPPED.add(sc.applicationId)
