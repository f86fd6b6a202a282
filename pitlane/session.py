"""Session settings and the shared folder that jobs write to.

Jobs that persist state (feature tables, streaming progress, saved models,
checkpoints) write below the folder named by ``spark.checkpoint.dir``. On a
cluster that folder must be shared storage; the session decides it. Only a
local session without the setting gets a fresh private folder.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

CHECKPOINT_KEY = "spark.checkpoint.dir"

# Settings every job relies on: UTC wall-clock arithmetic on zone-less times,
# adaptive execution with skew splitting for the lead-keyed joins.
REQUIRED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
}


def configure(spark: SparkSession) -> SparkSession:
    """Apply the settings that results depend on to a running session."""
    for key, value in REQUIRED_CONF.items():
        spark.conf.set(key, value)
    return spark


def local_session(app: str = "pitlane", cores: int = 8, shuffle_partitions: int = 8) -> SparkSession:
    """A local session for tests and single-machine runs."""
    spark = (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.ui.enabled", "false")
        .config("spark.driver.memory", "8g")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .getOrCreate()
    )
    spark.sparkContext.setLogLevel("ERROR")
    return configure(spark)


_LOCAL_ROOTS: dict[int, str] = {}


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and job state.

    Read from ``spark.checkpoint.dir`` of the running context. When it is
    unset on a local session a private folder is created once per context
    and registered; a cluster session without it is an error, since a
    machine-local folder would be lost with its executor.
    """
    sc = spark.sparkContext
    root = sc.getConf().get(CHECKPOINT_KEY, None) or _LOCAL_ROOTS.get(id(sc))
    if not root:
        if not sc.master.startswith("local"):
            raise ValueError(f"{CHECKPOINT_KEY} must name a shared folder on a cluster")
        root = tempfile.mkdtemp(prefix="pitlane-")
        _LOCAL_ROOTS[id(sc)] = root
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(root)
    return root.rstrip("/")


def job_dir(spark: SparkSession, job: str, run_id: str | None = None) -> str:
    """A folder for one job's state below the checkpoint root.

    With ``run_id`` the same folder is returned on every call, which is how a
    restarted job finds its progress; without it a fresh folder is used.
    """
    run = run_id or uuid.uuid4().hex[:12]
    path = f"{checkpoint_root(spark)}/{job}/{run}"
    if "://" not in path:
        os.makedirs(path, exist_ok=True)
    return path


def stored(df: DataFrame, job: str, together: str | None = None) -> DataFrame:
    """The frame as Parquet below the shared folder, for plans that read it several times.

    Unlike after ``cut_lineage``, each read takes only the columns and rows that it needs. Rows of one
    ``together`` value share a file, or a few where they are very many, so aggregates by that column
    shuffle little more than their results.
    """
    path = f"{job_dir(df.sparkSession, job)}/rows"
    if together:
        df = df.hint("rebalance", F.col(together))
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialize a frame reliably, so later stages and retries restart from it.

    Uses ``checkpoint()``, which writes below the shared checkpoint folder.
    """
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)
