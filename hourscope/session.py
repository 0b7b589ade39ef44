"""A SparkSession configured for these jobs."""

from __future__ import annotations

from pyspark.sql import SparkSession


def build_session(app_name: str = "hourscope", master: str | None = None,
                  shuffle_partitions: int | None = None, extra: dict | None = None) -> SparkSession:
    """Create or reuse a session with adaptive execution and skew handling on.

    Adaptive execution re-plans at run time: it turns a join into a broadcast
    join only when the measured side is below ``autoBroadcastJoinThreshold``,
    coalesces small shuffle partitions and splits skewed ones.  The web UI is
    off; time zone is UTC so dates and timestamps read the same everywhere.

    On a large cluster pass ``shuffle_partitions`` of about the largest
    shuffle's bytes / 128 MB (the postings de-duplication is the largest:
    every distinct posting crosses the network once); adaptive execution
    starts from that number and merges what turns out small.  The report jobs
    shuffle only summed cells, a tiny fraction of the payroll lines.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = {
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        # Scan splits and post-shuffle partitions of about the same size, small
        # enough to sort and hash in an executor core's share of memory; a hot
        # key's partition is split once it is 4x the median and over 256 MB.
        "spark.sql.files.maxPartitionBytes": "256m",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "128m",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "4",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "256m",
        # Checkpointed intermediates (shared cells, conformed rows) are removed by
        # Spark once nothing references them, so the shared folder does not fill up.
        "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
        "spark.sql.session.timeZone": "UTC",
        "spark.sql.execution.arrow.pyspark.enabled": "true",
        "spark.ui.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
    }
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
        conf["spark.sql.adaptive.coalescePartitions.initialPartitionNum"] = str(shuffle_partitions)
    conf.update(extra or {})
    for k, v in conf.items():
        builder = builder.config(k, v)
    return builder.getOrCreate()


_SHIPPED: set[str] = set()


def ship_library(spark: SparkSession) -> None:
    """Make this package importable by Python workers on every executor.

    Jobs that run Python on executors (grouped-map and stateful pandas
    functions) need the package there.  When it is not installed on the
    cluster, it is zipped once per application and added with ``addPyFile``,
    as ``--py-files`` would.
    """
    import os
    import zipfile

    from pyspark import SparkFiles

    sc = spark.sparkContext
    app = sc.applicationId
    if app in _SHIPPED:
        return
    root = os.path.dirname(os.path.abspath(__file__))
    # Staged in the application's own driver file area, which Spark creates
    # and removes with the application; executors fetch it from the driver.
    staging = os.path.join(SparkFiles.getRootDirectory(), "staging")
    os.makedirs(staging, exist_ok=True)
    target = os.path.join(staging, "hourscope.zip")
    with zipfile.ZipFile(target, "w") as zf:
        for folder, _, files in os.walk(root):
            for name in files:
                if name.endswith(".py"):
                    full = os.path.join(folder, name)
                    zf.write(full, os.path.relpath(full, os.path.dirname(root)))
    sc.addPyFile(target)
    _SHIPPED.add(app)
