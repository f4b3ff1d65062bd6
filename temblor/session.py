"""Session settings and the shared work folder.

Jobs that must cut lineage, keep streaming progress or stage rows write under the folder the
cluster names in ``spark.checkpoint.dir``. The setting is read from the session; only a local
session without it gets a fresh folder of its own, so a cluster job never falls back to
machine-local storage.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings every job relies on: UTC rendering of timestamps and adaptive execution, which
# coalesces small shuffle partitions and splits skewed ones at run time.
DEFAULT_CONF: dict[str, str] = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.ui.enabled": "false",
}


def build_session(master: str | None = None, app_name: str = "temblor",
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Create or reuse a session with the settings the jobs expect."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder of this session.

    Uses ``spark.checkpoint.dir`` (or a directory already given to ``setCheckpointDir``).
    A local-mode session without one gets a new folder; a cluster session without one is an
    error, since a local folder would not survive the loss of an executor's machine.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        current = spark.sparkContext.getCheckpointDir()
        if current:
            root = os.path.dirname(current.rstrip("/"))
    if not root:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
        root = tempfile.mkdtemp(prefix="temblor-")
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(root)
    return root


def new_work_dir(spark: SparkSession, purpose: str) -> str:
    """A fresh, never reused folder under the checkpoint root for one run of a job."""
    root = checkpoint_root(spark)
    path = f"{root.rstrip('/')}/temblor/{purpose}-{uuid.uuid4().hex[:12]}"
    if "://" not in path or path.startswith("file:"):
        os.makedirs(path.removeprefix("file:"), exist_ok=False)
    return path


def table_path(tables_dir: str, name: str) -> str:
    """Location of a named Parquet table inside a folder of tables."""
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def stream_source(tables_dir: str, name: str) -> str:
    """A path a file stream can read for a named table: its folder, or a glob of its file."""
    path = table_path(tables_dir, name)
    local = path.removeprefix("file:")
    if "://" not in path and not os.path.isdir(local):
        return path + "*"
    return path


def spread(df):
    """Spread a DataFrame with fewer partitions than the cluster has cores, before costly
    per-row work (parsing JSON documents and messages).

    Parquet splits by row group, so a small table in one row group would be parsed by a single
    task. Larger inputs already arrive in enough partitions and are left untouched, so the
    round-robin shuffle only ever moves small inputs.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < cores:
        return df.repartition(cores)
    return df
