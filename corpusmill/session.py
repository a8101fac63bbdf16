"""Spark session and checkpoint-folder helpers."""

from __future__ import annotations

import os
import re
import tempfile
import threading
import uuid

from pyspark.sql import DataFrame, SparkSession

# Settings every job relies on: UTC timestamps, adaptive execution (runtime
# partition coalescing, skew-join splitting, broadcast conversion) and Arrow
# for the few Python-side steps.
DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
}


def build_session(master: str | None = None, app_name: str = "corpusmill",
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Return a session with the library's defaults; ``conf`` overrides them."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def _is_local(spark: SparkSession) -> bool:
    """True when driver and executors are one process and share its disk."""
    return re.fullmatch(r"local(\[[^\]]*\])?", spark.sparkContext.master) is not None


_LOCAL_ROOTS: dict[str, str] = {}


def _configured_root(spark: SparkSession) -> str | None:
    return spark.conf.get("spark.checkpoint.dir", None)


def checkpoint_root(spark: SparkSession) -> str:
    """Shared folder for checkpoints, stream state and stage tables, as a full URI.

    The cluster names it in ``spark.checkpoint.dir``; a path without a scheme
    belongs to the default file system. Only a local session may leave the
    setting out: one fresh folder then serves the whole application.
    Elsewhere executors could not see each other's local folders, so a
    missing setting raises ``ValueError``.
    """
    root = _configured_root(spark)
    if not root:
        if not _is_local(spark):
            raise ValueError("set spark.checkpoint.dir to a folder that the driver and all executors share")
        app = spark.sparkContext.applicationId
        if app not in _LOCAL_ROOTS:
            _LOCAL_ROOTS[app] = "file://" + tempfile.mkdtemp(prefix="corpusmill-")
        root = _LOCAL_ROOTS[app]
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(root)
    fs = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    root = fs.makeQualified(path).toString()
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(f"{root}/rdd")
    return root


def scratch_dir(spark: SparkSession, name: str) -> str:
    """A new path below the checkpoint root for one run of a job; writers create it."""
    return f"{checkpoint_root(spark)}/{name}/{uuid.uuid4().hex}"


def stage_table(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to the shared folder and return it as read from there.

    Cuts the lineage: later steps neither recompute ``df`` nor depend on the
    executors that produced it.
    """
    path = f"{scratch_dir(df.sparkSession, name)}/table"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


_SHIPPED: set[str] = set()
_SHIPPING = threading.Lock()


def ship_package(spark: SparkSession) -> None:
    """Make this package importable in Python workers (once per context).

    Operators that run Python inside tasks (Arrow-batched parsers, the
    annotator runner, heavy-hitter summaries) call this; it zips the package
    and adds it with ``addPyFile``, as ``--py-files`` would.
    """
    import zipfile

    sc = spark.sparkContext
    key = sc.applicationId
    # Jobs started side by side from several threads would add the file twice, which Spark refuses.
    with _SHIPPING:
        if key in _SHIPPED:
            return
        pkg_dir = os.path.dirname(os.path.abspath(__file__))
        out = os.path.join(tempfile.mkdtemp(prefix="corpusmill-pkg-"), "corpusmill.zip")
        with zipfile.ZipFile(out, "w", zipfile.ZIP_DEFLATED) as zf:
            for folder, _, files in os.walk(pkg_dir):
                for name in files:
                    if name.endswith(".py"):
                        full = os.path.join(folder, name)
                        zf.write(full, os.path.relpath(full, os.path.dirname(pkg_dir)))
        sc.addPyFile(out)
        _SHIPPED.add(key)
