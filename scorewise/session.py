"""Session settings and the shared working folder of a job.

Jobs that persist state (models, written tables, stream checkpoints) keep it
under one *workspace* folder.  On a cluster that folder must be shared storage
visible to every executor, so it is taken from the session:

1. ``scorewise.workspace`` if the session sets it, else
2. the folder named by ``spark.checkpoint.dir`` (the cluster's shared
   checkpoint location), else
3. the session's checkpoint directory if ``setCheckpointDir`` was called.

There is deliberately no fallback to a machine-local temporary folder.
"""

from __future__ import annotations

import hashlib
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession

WORKSPACE_CONF = "scorewise.workspace"

RECOMMENDED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    # Batch jobs need no web UI; pass {"spark.ui.enabled": "true"} to get one.
    "spark.ui.enabled": "false",
}


def build_session(app_name: str = "scorewise", master: str | None = None,
                  conf: dict[str, str] | None = None) -> SparkSession:
    """A session with the settings the jobs are tuned for (UTC, adaptive execution)."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for k, v in {**RECOMMENDED_CONF, **(conf or {})}.items():
        builder = builder.config(k, v)
    return builder.getOrCreate()


def workspace(spark: SparkSession) -> str:
    """The shared folder where jobs keep models, tables and checkpoints."""
    explicit = spark.conf.get(WORKSPACE_CONF, None)
    if explicit:
        return explicit.rstrip("/")
    ckpt = spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
    if not ckpt:
        ckpt = spark.sparkContext.getCheckpointDir()
    if not ckpt:
        raise RuntimeError(
            "no shared working folder: set spark.checkpoint.dir (or scorewise.workspace) "
            "to a location every executor can reach")
    return ckpt.rstrip("/") + "/scorewise"


def workspace_path(spark: SparkSession, *parts: str) -> str:
    return "/".join([workspace(spark), *[p.strip("/") for p in parts]])


def file_system(spark: SparkSession, path: str, encoded: bool = False):
    """The Hadoop file system of a path, and the path in its form; encoded paths are URIs."""
    hadoop = spark.sparkContext._jvm.org.apache.hadoop.fs
    path = hadoop.Path(spark.sparkContext._jvm.java.net.URI(path)) if encoded else hadoop.Path(path)
    return path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), path


def fingerprint(df: DataFrame, *extra: str) -> str:
    """A short identity for an input: its files with length and modification time, plus any extra labels.

    Models and derived tables are stored under this identity so that a job can
    reuse what an earlier job built from the same input, and a table that was
    overwritten in place counts as another input.
    """
    h = hashlib.sha1()
    files = sorted(df.inputFiles())
    states = {}
    for folder in {f.rsplit("/", 1)[0] for f in files}:
        fs, path = file_system(df.sparkSession, folder, encoded=True)
        states |= {(folder, s.getPath().getName()): (s.getLen(), s.getModificationTime()) for s in fs.listStatus(path)}
    for f in files:
        folder, name = f.rsplit("/", 1)
        h.update(f"{f} {states.get((folder, unquote(name)))}".encode())
    for e in extra:
        h.update(str(e).encode())
    return h.hexdigest()[:16]
