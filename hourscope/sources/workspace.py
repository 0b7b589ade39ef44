"""Where jobs keep their tables: the cluster's shared checkpoint folder.

Jobs that write tables (report tables, stage snapshots, merge targets,
streaming checkpoints) put them under a folder the caller names, or, when the
caller names none, under the folder the session names in
``spark.checkpoint.dir``, which on a cluster is shared storage every executor
can reach.  Only a local session without that setting gets a fresh folder of
its own.
"""

from __future__ import annotations

import hashlib
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def checkpoint_dir(spark: SparkSession) -> str:
    """The session's checkpoint folder, set up for local sessions that lack one."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if current:
        if not sc.getCheckpointDir():
            sc.setCheckpointDir(current)
        return sc.getCheckpointDir().rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at shared storage (for example an HDFS or object-store "
            "folder) so jobs can write tables and cut lineage"
        )
    local = tempfile.mkdtemp(prefix="hourscope-")
    sc.setCheckpointDir(local)
    return sc.getCheckpointDir().rstrip("/")


def job_dir(spark: SparkSession, job: str) -> str:
    """A folder for one job's tables beside the session's checkpoints.

    Spark keeps checkpoints in a subfolder of its own for each application.
    Tables go next to it, so the next application finds and replaces them.
    """
    return f"{checkpoint_dir(spark).rpartition('/')[0]}/hourscope/{job}"


def source_key(spark: SparkSession, source: str) -> str:
    """A name for the files at ``source`` that stays when files are added and changes when they are replaced."""
    files = spark.read.format("binaryFile").load(source)
    oldest = files.agg(F.min(F.struct("modificationTime", "path", "length"))).first()[0]
    return hashlib.sha1(f"{source}|{oldest}".encode()).hexdigest()[:12]


def new_run_id() -> str:
    return uuid.uuid4().hex[:12]


def write_step(rows: DataFrame, path: str) -> DataFrame:
    """Write a job's intermediate table to ``path`` and read it back.

    Spark removes the shuffle files behind it at once, rather than when the
    driver next collects garbage, so a job of many steps needs disk for one.
    """
    spark, cleanup = rows.sparkSession, "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    before = spark.conf.get(cleanup)
    spark.conf.set(cleanup, "true")
    try:
        rows.write.parquet(path)
    finally:
        spark.conf.set(cleanup, before)
    return spark.read.parquet(path)


def empty_step(spark: SparkSession, path: str) -> None:
    """Free the disk of a table that :func:`write_step` wrote in this run and that no later step reads."""
    spark.createDataFrame([], "done boolean").write.mode("overwrite").parquet(path)
