"""Where jobs keep their intermediate and output tables.

Jobs never write to a machine-local temporary folder: on a cluster that
folder is not shared between executors and is lost with the machine.  They
write under the shared folder the cluster names in ``spark.checkpoint.dir``
(also used for ``DataFrame.checkpoint``).  Callers that run without one --
unit tests on a laptop -- set it themselves before calling a job.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

CHECKPOINT_CONF = "spark.checkpoint.dir"


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared work folder, from the session's settings."""
    sc = spark.sparkContext
    current = sc._jsc.sc().getCheckpointDir()
    path = current.get() if current.isDefined() else sc.getConf().get(CHECKPOINT_CONF, None)
    if not path and sc.master.startswith("local"):
        # One machine runs every task, so a folder of its own is shared by all of them.
        path = tempfile.mkdtemp(prefix="shopframe-work-")
    if not path:
        raise RuntimeError(
            f"{CHECKPOINT_CONF} is not set; point it at a folder every executor can reach")
    if not current.isDefined():
        sc.setCheckpointDir(path)
    return path.rstrip("/")


def job_dir(spark: SparkSession, job: str, run_id: str | None = None) -> str:
    """A fresh folder for one run of ``job`` under the shared work folder."""
    return f"{shared_dir(spark)}/{job}/{run_id or uuid.uuid4().hex}"


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialise ``df`` in the shared checkpoint folder and cut its lineage.

    Reliable checkpoints survive the loss of an executor, unlike local ones.
    """
    shared_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def stored(df: DataFrame, job: str) -> DataFrame:
    """Write ``df`` to a new folder under the shared work folder and read it back.

    Later steps then start from the files, whatever executor is lost, and
    Spark knows the table's true size when it picks a join.
    """
    path = job_dir(df.sparkSession, job)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def broadcast_if_small(df: DataFrame, max_rows: int = 1_000_000) -> DataFrame:
    """Mark a narrow, stored ``df`` for broadcast if it has at most ``max_rows`` rows.

    Above that Spark joins it by shuffling; the result is the same.
    """
    return F.broadcast(df) if df.count() <= max_rows else df
