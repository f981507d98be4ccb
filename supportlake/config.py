"""Session settings and shared storage locations.

Every job that writes a table, a streaming checkpoint or a lineage-cutting
checkpoint does so below the folder the cluster names in
``spark.checkpoint.dir``. That folder must be reachable from every executor
(HDFS, S3, a shared mount). Only a local-mode session with no setting gets a
private folder of its own, so that the library also runs on a laptop.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"

# Settings the jobs rely on; applied with ``tune_session`` when they are unset.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
}


def tune_session(spark: SparkSession) -> None:
    """Apply ``RECOMMENDED_CONF`` entries that the session has not set itself."""
    for key, value in RECOMMENDED_CONF.items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def shared_dir(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    The setting is read from the session. A local-mode session without one
    gets a fresh private folder; on a cluster the setting is required.
    """
    sc = spark.sparkContext
    configured = sc.getConf().get(CHECKPOINT_CONF, None) or spark.conf.get(CHECKPOINT_CONF, None)
    if configured:
        if sc.getCheckpointDir() is None:
            sc.setCheckpointDir(configured)
        return configured.rstrip("/")
    if sc.getCheckpointDir() is not None:
        # setCheckpointDir(d) stores d/<uuid>; use d itself
        return sc.getCheckpointDir().rstrip("/").rsplit("/", 1)[0]
    if not _is_local(spark):
        raise RuntimeError(
            f"{CHECKPOINT_CONF} is not set: name a folder that every executor can reach"
        )
    # Later calls find this folder through getCheckpointDir.
    own = tempfile.mkdtemp(prefix="supportlake-")
    sc.setCheckpointDir(own)
    return own


def run_dir(spark: SparkSession, name: str) -> str:
    """A new, unused folder path below the shared folder, for one run of ``name``."""
    return f"{shared_dir(spark)}/supportlake/{name}-{uuid.uuid4().hex[:12]}"


def _fs_and_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs, hpath


def remove_own_dir(spark: SparkSession, path: str) -> None:
    """Remove a folder that the calling job created earlier in the same run."""
    fs, hpath = _fs_and_path(spark, path)
    if fs.exists(hpath):
        fs.delete(hpath, True)


def list_names(spark: SparkSession, path: str) -> list[str]:
    """Names of the files and folders in ``path``; none if there is no such folder."""
    fs, hpath = _fs_and_path(spark, path)
    return [status.getPath().getName() for status in fs.listStatus(hpath)] if fs.exists(hpath) else []


def write_text(spark: SparkSession, path: str, text: str, replace: bool = True) -> None:
    """Write a small file that records a job's progress; without ``replace``, fail if there is one."""
    fs, hpath = _fs_and_path(spark, path)
    out = fs.create(hpath, replace)
    try:
        out.write(bytearray(text.encode("utf-8")))
    finally:
        out.close()


def read_text(spark: SparkSession, path: str) -> str | None:
    fs, hpath = _fs_and_path(spark, path)
    if not fs.exists(hpath):
        return None
    jvm = spark.sparkContext._jvm
    stream = fs.open(hpath)
    try:
        return str(jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8"))
    finally:
        stream.close()
