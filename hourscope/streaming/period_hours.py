"""Streaming period totals of payroll postings.

Two streaming jobs read postings as they land in a folder:

* running totals per cost center, site, period and hour code, written after
  every micro-batch and restartable from their checkpoint;
* per-period totals that close each fiscal period a grace time after it ends,
  emit the period once, and send postings that arrive later to a side table.

Both write through ``foreachBatch`` into folders tagged with the batch id; a
batch that is retried after a failure writes the same rows again, and readers
count every posting or key once, so the output is exactly-once for readers.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from hourscope import schemas
from hourscope.operators.periods import period_predicate
from hourscope.sources.inputs import read_table, table_path
from hourscope.sources.workspace import checkpoint_dir, job_dir, source_key

TOTAL_KEYS = ("cost_center", "site", "fiscal_year", "fiscal_period", "hour_code")


def table_glob(data_dir: str, name: str) -> str:
    """A path pattern matching a table stored as one file or as a folder of files.

    The file stream source needs a folder or a pattern; a one-letter character
    class turns the table's own name into a pattern that matches only it.
    """
    path = table_path(data_dir, name)
    return f"{path[:-1]}[{path[-1]}]"


def _latest_per_key(spark: SparkSession, path: str, keys, schema: T.StructType, before: int | None = None) -> DataFrame:
    """Newest batch's row per key from a folder of batches, or of those ``before`` one."""
    full = T.StructType(schema.fields + [T.StructField("batch_id", T.LongType())])
    rows = spark.read.schema(full).parquet(path)
    rows = rows if before is None else rows.where(F.col("batch_id") < before)
    cols = [f.name for f in schema.fields]
    values = [c for c in cols if c not in keys]
    latest = rows.groupBy(*keys).agg(F.max_by(F.struct(*values), "batch_id").alias("v"))
    return latest.select(*keys, *[F.col(f"v.{c}").alias(c) for c in values])


# ---------------------------------------------------------------------------
# Running totals.

_TOTALS_SCHEMA = T.StructType([
    T.StructField("cost_center", T.StringType()), T.StructField("site", T.StringType()),
    T.StructField("fiscal_year", T.IntegerType()), T.StructField("fiscal_period", T.IntegerType()),
    T.StructField("hour_code", T.IntegerType()), T.StructField("postings", T.LongType()),
    T.StructField("actual_hours", T.DecimalType(28, 2)), T.StructField("budget_hours", T.DecimalType(28, 2)),
    T.StructField("last_posted_at", T.TimestampType()),
])

#: Up to so many repeated posting ids (8 bytes each) are broadcast; more are joined by a shuffle.
_FEW_REPEATS = 1_000_000


def _postings(spark: SparkSession, source: str, max_files_per_trigger: int | None):
    reader = spark.readStream.schema(schemas.PAY_HOURS)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(source)


def _count_batch(output_dir: str):
    """Batch writer: add the postings not counted before to the totals of their keys.

    The ids of every batch are kept under ``seen/``.  Only ids are shuffled to
    find copies; just the postings that have any are then looked at one by one.
    """

    def write(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        ids = batch.groupBy("posting_id").agg((F.count(F.lit(1)) > 1).alias("several"))
        if batch_id:
            before = spark.read.parquet(f"{output_dir}/seen").where((F.col("batch_id") < batch_id) & ~F.col("earlier"))
            before = before.select(F.col("posting_id").alias("id"), F.lit(True).alias("earlier"))
            ids = ids.join(before, F.col("posting_id").eqNullSafe(F.col("id")), "left").drop("id")
        else:
            ids = ids.withColumn("earlier", F.lit(False))
        own = f"{output_dir}/seen/batch_id={batch_id}"
        ids.withColumn("earlier", F.coalesce("earlier", F.lit(False))).write.mode("overwrite").parquet(own)

        again = spark.read.parquet(own).where("several or earlier").select(F.col("posting_id").alias("id"), "earlier")
        again = F.broadcast(again) if again.count() <= _FEW_REPEATS else again
        columns = ["posting_id", *TOTAL_KEYS, "actual_hours", "budget_hours", "posted_at"]
        postings, same = batch.select(*columns), F.col("posting_id").eqNullSafe(F.col("id"))
        copies = postings.join(again.where("not earlier"), same, "left_semi").dropDuplicates(["posting_id"])
        new = postings.join(again, same, "left_anti").unionByName(copies).groupBy(*TOTAL_KEYS).agg(
            F.count(F.lit(1)).alias("postings"), F.sum("actual_hours").alias("actual_hours"),
            F.sum("budget_hours").alias("budget_hours"), F.max("posted_at").alias("last_posted_at"),
        )
        if batch_id:
            totals = _latest_per_key(spark, f"{output_dir}/updates", TOTAL_KEYS, _TOTALS_SCHEMA, before=batch_id)
            both = new.withColumn("new", F.lit(True)).unionByName(totals.withColumn("new", F.lit(False)))
            new = both.groupBy(*TOTAL_KEYS).agg(
                F.sum("postings").alias("postings"), F.sum("actual_hours").alias("actual_hours"),
                F.sum("budget_hours").alias("budget_hours"), F.max("last_posted_at").alias("last_posted_at"), F.max("new").alias("new"),
            ).where("new").drop("new")
        typed = new.select(*[F.col(f.name).cast(f.dataType) for f in _TOTALS_SCHEMA])
        typed.write.mode("overwrite").parquet(f"{output_dir}/updates/batch_id={batch_id}")

    return write


def start_period_totals(spark: SparkSession, source: str, output_dir: str, available_now: bool = True,
                        max_files_per_trigger: int | None = None):
    """Start the running-totals stream over the posting files at ``source``.

    Re-sent copies are dropped by posting id whenever they arrive.  The ids
    seen are kept in a table beside the totals, not in memory.
    Late postings simply update their period: nothing is dropped for lateness.
    """
    writer = (_postings(spark, source, max_files_per_trigger).writeStream
              .foreachBatch(_count_batch(output_dir))
              .option("checkpointLocation", f"{output_dir}/_checkpoint"))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def read_period_totals(spark: SparkSession, output_dir: str) -> DataFrame:
    """Current totals: the newest update of every key."""
    totals = _latest_per_key(spark, f"{output_dir}/updates", TOTAL_KEYS, _TOTALS_SCHEMA)
    return totals.withColumns({c: F.col(c).cast("double") for c in ("actual_hours", "budget_hours")})


# Layout of the streaming state; part of the default checkpoint folder name so
# that a job whose state layout changed never resumes an older checkpoint.
STATE_LAYOUT = 5


def _default_dir(spark: SparkSession, job: str, source: str) -> str:
    return f"{job_dir(spark, job)}/{source_key(spark, source)}-{STATE_LAYOUT}"


def stream_period_hours(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """Stream the payroll postings of ``data_dir`` to completion and return the totals.

    Running it again with the same output folder resumes from the checkpoint
    and counts nothing twice.
    """
    checkpoint_dir(spark)
    source = table_glob(data_dir, "pay_hours")
    out = output_dir or _default_dir(spark, "stream_period_hours", source)
    query = start_period_totals(spark, source, out)
    query.awaitTermination()
    return read_period_totals(spark, out)


# ---------------------------------------------------------------------------
# Closed periods.

_PERIOD = ("fiscal_year", "fiscal_period")
_CODE = (*_PERIOD, "hour_code")

_POSTINGS_SCHEMA = """posting_id bigint, hour_code int, actual_hours decimal(18,2), budget_hours decimal(18,2),
    posted_at timestamp, batch_id bigint, fiscal_year int, fiscal_period int"""
_CLOSED_SCHEMA = """fiscal_year int, fiscal_period int, hour_code int, postings bigint, actual_hours double,
    budget_hours double, batch_id bigint"""


def _read_written(spark: SparkSession, path: str, schema: str) -> DataFrame:
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as error:
        # Nothing of this kind has been written yet; any other failure is a real one.
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema)


def _code_totals(postings: DataFrame) -> DataFrame:
    """Totals per period and hour code, counting each posting id once."""
    return postings.drop("batch_id", "posted_at").dropDuplicates(["posting_id"]).groupBy(*_CODE).agg(
        F.count(F.lit(1)).alias("postings"),
        F.sum("actual_hours").cast("double").alias("actual_hours"),
        F.sum("budget_hours").cast("double").alias("budget_hours"),
    )


def _close_due_periods(periods: DataFrame, output_dir: str, delay: str, salts: int):
    """Batch writer: file postings as on time or late, then emit the periods whose grace time has passed."""

    def write(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        filed = batch.join(F.broadcast(periods), list(_PERIOD)).withColumn(
            "on_time", F.coalesce(F.col("posted_at") < F.col("close_at"), F.lit(False))).persist()
        columns = ["posting_id", "hour_code", "actual_hours", "budget_hours", "posted_at", *_PERIOD]
        # A period's postings go to at most ``salts`` tasks and files, however busy it is.
        bucket = F.pmod(F.xxhash64("posting_id"), F.lit(salts))
        (filed.where("on_time").select(*columns).repartition(*_PERIOD, bucket)
         .write.mode("overwrite").partitionBy(*_PERIOD).parquet(f"{output_dir}/on_time/batch_id={batch_id}"))
        filed.where("not on_time").select(*columns).write.mode("overwrite").parquet(f"{output_dir}/late/batch_id={batch_id}")
        filed.agg(F.max("posted_at").alias("posted_at")).write.mode("overwrite").parquet(
            f"{output_dir}/progress/batch_id={batch_id}")
        filed.unpersist()

        reached = spark.read.schema("posted_at timestamp, batch_id bigint").parquet(f"{output_dir}/progress").agg(
            (F.max("posted_at") - F.expr(f"interval {delay}")).alias("reached"))
        emitted = _read_written(spark, f"{output_dir}/closed", _CLOSED_SCHEMA).where(F.col("batch_id") < batch_id)
        due = (periods.join(F.broadcast(reached), F.col("close_at") <= F.col("reached"))
               .join(emitted.select(*_PERIOD).distinct(), list(_PERIOD), "left_anti").select(*_PERIOD))
        # At most one row per fiscal period; as literals they prune the folders that are read.
        keys = [tuple(r) for r in due.collect()]
        on_time = _read_written(spark, f"{output_dir}/on_time", _POSTINGS_SCHEMA).where(period_predicate(keys))
        _code_totals(on_time).write.mode("overwrite").parquet(f"{output_dir}/closed/batch_id={batch_id}")

    return write


def start_closed_periods(spark: SparkSession, source: str, calendar: DataFrame, output_dir: str,
                         grace_days: int = 14, delay: str = "1 day", available_now: bool = True,
                         max_files_per_trigger: int | None = None, salts: int = 8):
    """Start the closed-period stream.

    A posting is on time when posted before the start of the day
    ``period_end + grace_days + 1``.  That depends on the posting alone, so the
    order in which files arrive changes nothing.  On-time postings are filed
    by period under ``on_time/`` and the others under ``late/``.  Once the
    newest posting time seen, less ``delay``, passes a period's close time, its
    totals are emitted once to ``closed/``.  On-time postings that arrive after
    that are filed like any other and counted by :func:`read_closed_periods`.

    No operator keeps state between batches: progress is in the checkpoint and
    the tables written, so memory doesn't grow with the feed.
    """
    # One row per fiscal period; the calendar has a fixed size, so it is broadcast.
    close_at = F.to_timestamp(F.date_add("period_end", grace_days + 1))
    periods = calendar.select(*_PERIOD, close_at.alias("close_at")).distinct()
    writer = (_postings(spark, source, max_files_per_trigger).writeStream
              .foreachBatch(_close_due_periods(periods, output_dir, delay, salts))
              .option("checkpointLocation", f"{output_dir}/_checkpoint"))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def read_closed_periods(spark: SparkSession, output_dir: str) -> DataFrame:
    """Per period and hour code: on-time totals (so far, for open periods) and the number of late postings.

    Closed periods are taken as emitted.  Only periods that are open, or got
    on-time postings after they were emitted, are counted from their postings.
    """
    closed = _read_written(spark, f"{output_dir}/closed", _CLOSED_SCHEMA)
    on_time = _read_written(spark, f"{output_dir}/on_time", _POSTINGS_SCHEMA)
    emitted = closed.groupBy(*_PERIOD).agg(F.min("batch_id").alias("emitted"))
    newest = on_time.groupBy(*_PERIOD).agg(F.max("batch_id").alias("newest"))
    changed = newest.join(emitted, list(_PERIOD), "left").where("emitted is null or newest > emitted").select(*_PERIOD)
    keys = [tuple(r) for r in changed.collect()]
    recount = period_predicate(keys)
    totals = closed.where(~recount).drop("batch_id").unionByName(_code_totals(on_time.where(recount)))
    late = _code_totals(_read_written(spark, f"{output_dir}/late", _POSTINGS_SCHEMA)).select(
        *_CODE, F.col("postings").alias("late_postings"))
    return totals.join(late, list(_CODE), "full").select(
        *_CODE,
        F.coalesce("postings", F.lit(0)).cast("long").alias("on_time_postings"),
        F.coalesce("late_postings", F.lit(0)).cast("long").alias("late_postings"),
        F.col("actual_hours").alias("on_time_actual_hours"),
        F.col("budget_hours").alias("on_time_budget_hours"),
    )


def stream_closed_period_hours(spark: SparkSession, data_dir: str, grace_days: int = 14,
                               output_dir: str | None = None, salts: int = 8) -> DataFrame:
    """Stream the postings of ``data_dir`` through the closed-period job and return its totals."""
    checkpoint_dir(spark)
    source = table_glob(data_dir, "pay_hours")
    out = output_dir or _default_dir(spark, f"stream_closed_period_hours_g{grace_days}_s{salts}", source)
    query = start_closed_periods(spark, source, read_table(spark, data_dir, "fiscal_calendar"), out, grace_days,
                                 salts=salts)
    query.awaitTermination()
    return read_closed_periods(spark, out)
