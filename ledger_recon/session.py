"""Session settings the library relies on, and where it may write.

Business times are UTC. Output folders live under the shared folder the
cluster names in ``spark.checkpoint.dir``; each run takes a fresh sub-folder,
so nothing written earlier is ever removed or overwritten.
"""

from __future__ import annotations

import tempfile
import uuid
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession

# Default clock of a run when the caller gives none: a fixed instant after the
# last gateway report, so that repeated runs of one query agree.
DEFAULT_AS_OF = datetime(2026, 5, 8, 0, 0, 0, tzinfo=timezone.utc)


def use_utc(spark: SparkSession) -> None:
    """Render and truncate timestamps in UTC for the rest of the session."""
    if spark.conf.get("spark.sql.session.timeZone") != "UTC":
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and written tables.

    Read from ``spark.checkpoint.dir``. Only a local session without one gets a
    fresh folder of its own, which is then registered as its checkpoint folder.
    """
    sc = spark.sparkContext
    if sc.getCheckpointDir():
        return sc.getCheckpointDir().rstrip("/")
    configured = sc.getConf().get("spark.checkpoint.dir", None) or spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir().rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by all executors")
    root = tempfile.mkdtemp(prefix="ledger-recon-")
    sc.setCheckpointDir(root)
    return sc.getCheckpointDir().rstrip("/")


def run_dir(spark: SparkSession, purpose: str) -> str:
    """A new, unique folder for one run's outputs under the checkpoint root."""
    stamp = datetime.now(timezone.utc).strftime("%Y%m%dT%H%M%S")
    return f"{checkpoint_root(spark)}/{purpose}/{stamp}-{uuid.uuid4().hex[:12]}"


def stored(df: DataFrame, purpose: str) -> DataFrame:
    """Write ``df`` to a new folder under the checkpoint root and read it back."""
    path = run_dir(df.sparkSession, purpose)
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)


def local_path(path: str) -> str:
    """The file-system path of a ``file:`` URI, for the few driver-side file reads."""
    return path[len("file:"):] if path.startswith("file:") else path
