"""Session helpers: a recommended SparkSession and the shared work folder."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings that matter for the jobs in this library. Adaptive execution
# coalesces small shuffle partitions and splits skewed join partitions at
# run time; the session time zone keeps timestamp text stable.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
}


def build_session(master: str | None = None, app_name: str = "ledgerlake",
                  shuffle_partitions: int | None = None,
                  extra_conf: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a SparkSession with the library's recommended settings."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = dict(RECOMMENDED_CONF)
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra_conf or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def shared_dir(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    On a cluster this must be a folder every executor can reach (HDFS, S3,
    a shared mount). It is read from the session. Only a local-mode session
    without the setting gets a private folder of its own, which is then
    registered as the checkpoint folder as well.
    """
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        return configured.rstrip("/")
    current = spark.sparkContext.getCheckpointDir()
    if current:
        return current.rstrip("/")
    if not spark.sparkContext.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by all executors")
    folder = tempfile.mkdtemp(prefix="ledgerlake-")
    spark.conf.set("spark.checkpoint.dir", folder)
    spark.sparkContext.setCheckpointDir(folder)
    return folder


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Make sure ``DataFrame.checkpoint()`` writes under the shared folder."""
    folder = shared_dir(spark)
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(folder)
    return folder


def new_work_path(spark: SparkSession, purpose: str) -> str:
    """The full address of a fresh folder under the shared folder for one job run."""
    return qualified(spark, f"{shared_dir(spark)}/ledgerlake/{purpose}/{uuid.uuid4().hex}")


def qualified(spark: SparkSession, path: str) -> str:
    """``path`` as a full address, resolved as Spark resolves it.

    A path without a scheme belongs to the cluster's default file system, which
    need not be the local disk. Resolve paths on the driver, before tasks use them.
    """
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    files = hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration())
    return files.makeQualified(hadoop_path).toString()


def filesystem(path: str):
    """A pyarrow file system and the path within it, for the full address of a file or folder.

    Use :func:`qualified` first. ``s3a`` and ``s3n`` addresses are read as ``s3``.
    """
    from pyarrow import fs as pafs

    scheme, _, rest = path.partition(":")
    if not rest or "/" in scheme:
        return pafs.LocalFileSystem(), path
    if scheme == "file":
        return pafs.LocalFileSystem(), "/" + rest.lstrip("/")
    return pafs.FileSystem.from_uri(f"s3:{rest}" if scheme in ("s3a", "s3n") else path)
