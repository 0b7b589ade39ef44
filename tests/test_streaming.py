"""Streaming jobs over postings that land in a folder file by file."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from builders import hours_row
from hourscope import schemas
from hourscope.streaming.period_hours import (
    read_closed_periods,
    read_period_totals,
    start_closed_periods,
    start_period_totals,
)


def _land(spark, folder, name, rows):
    spark.createDataFrame(rows, schemas.PAY_HOURS).coalesce(1).write.parquet(f"{folder}/{name}")


def _brute_totals(rows):
    seen, out = set(), {}
    for r in rows:
        if r[0] in seen:
            continue
        seen.add(r[0])
        key = (r[1], r[2], r[3], r[4], r[5])
        n, a, b, last = out.get(key, (0, None, None, None))
        a = a if r[6] is None else (a or 0) + float(r[6])
        b = b if r[7] is None else (b or 0) + float(r[7])
        out[key] = (n + 1, a, b, max(last, r[9]) if last else r[9])
    return sorted(k + v for k, v in out.items())


def test_running_totals_survive_restart_without_double_counting(spark, scratch):
    src, out = f"{scratch}/landing", f"{scratch}/totals"
    first = [hours_row(101, 8), hours_row(104, 2), hours_row(101, None, 3)]
    second = [hours_row(101, 4), first[0]]  # the second file re-sends a posting
    _land(spark, src, "a", first)
    start_period_totals(spark, f"{src}/*", out).awaitTermination()
    _land(spark, src, "b", second)
    start_period_totals(spark, f"{src}/*", out).awaitTermination()
    start_period_totals(spark, f"{src}/*", out).awaitTermination()  # nothing new: no change
    got = sorted(tuple(r) for r in read_period_totals(spark, out).collect())
    assert got == _brute_totals(first + second)


def test_running_totals_keep_no_operator_state_and_count_copies_across_batches_once(spark, scratch):
    src, out = f"{scratch}/landing", f"{scratch}/totals"
    first = [hours_row(101, 8), hours_row(104, 2), hours_row(101, 0.1)]
    second = [first[0], first[0], hours_row(101, 0.2), hours_row(206, 1)]
    third = [first[1], second[2], second[3], hours_row(206, None)]
    for name, rows in zip("abc", (first + first[:1], second, third)):
        _land(spark, src, name, rows)
        query = start_period_totals(spark, f"{src}/*", out)
        query.awaitTermination()
        assert not query.lastProgress["stateOperators"]
    got = {r.hour_code: (r.postings, r.actual_hours) for r in read_period_totals(spark, out).collect()}
    assert got == {101: (3, 8.3), 104: (1, 2.0), 206: (2, 1.0)}


def test_closed_periods_emit_once_and_count_late_postings(spark, scratch, data_root):
    from hourscope.sources.inputs import read_table

    calendar = read_table(spark, f"{data_root}/sf0.001", "fiscal_calendar")
    end = calendar.where("fiscal_year = 2026 and fiscal_period = 5").select(F.max("period_end")).first()[0]
    close = dt.datetime.combine(end + dt.timedelta(days=15), dt.time())
    on_time = [hours_row(101, 8, posted=close - dt.timedelta(days=3)),
               hours_row(101, 2, posted=close - dt.timedelta(hours=1))]
    late = hours_row(101, 5, posted=close + dt.timedelta(days=2))
    far = hours_row(101, 1, year=2027, period=9, posted=close + dt.timedelta(days=60))
    src, out = f"{scratch}/landing", f"{scratch}/closed"
    _land(spark, src, "a", on_time + [on_time[0]])
    _land(spark, src, "b", [late])
    _land(spark, src, "c", [far])
    start_closed_periods(spark, f"{src}/*", calendar, out, grace_days=14, max_files_per_trigger=1).awaitTermination()
    rows = {(r.fiscal_year, r.fiscal_period): r for r in read_closed_periods(spark, out).collect()}
    r = rows[(2026, 5)]
    assert (r.on_time_postings, r.late_postings, r.on_time_actual_hours) == (2, 1, 10.0)
    closed = spark.read.parquet(f"{out}/closed").where("fiscal_year = 2026 and fiscal_period = 5")
    assert [(x.hour_code, x.postings, x.actual_hours) for x in closed.collect()] == [(101, 2, 10.0)]
    assert [x.posting_id for x in spark.read.parquet(f"{out}/late").collect()] == [late[0]]
    assert rows[(2027, 9)].on_time_postings == 1


def test_busy_period_is_split_over_files_and_added_back(spark, scratch, data_root):
    from hourscope.sources.inputs import read_table

    calendar = read_table(spark, f"{data_root}/sf0.001", "fiscal_calendar")
    end = calendar.where("fiscal_year = 2026 and fiscal_period = 5").select(F.max("period_end")).first()[0]
    close = dt.datetime.combine(end + dt.timedelta(days=15), dt.time())
    busy = [hours_row(101 + i % 3, i % 7 + 1, posted=close - dt.timedelta(hours=i + 1)) for i in range(60)]
    src, out = f"{scratch}/landing", f"{scratch}/closed"
    _land(spark, src, "a", busy + busy[:5])
    # Otherwise so few rows are put back into one task.
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    start_closed_periods(spark, f"{src}/*", calendar, out, grace_days=14, salts=4).awaitTermination()
    spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    rows = {r.hour_code: r for r in read_closed_periods(spark, out).collect()
            if (r.fiscal_year, r.fiscal_period) == (2026, 5)}
    for code in (101, 102, 103):
        mine = [b for b in busy if b[5] == code]
        assert rows[code].on_time_postings == len(mine)
        assert rows[code].on_time_actual_hours == float(sum(b[6] for b in mine))
    files = spark.read.parquet(f"{out}/on_time").select(F.input_file_name()).distinct().count()
    assert 1 < files <= 4


def test_arrival_in_pieces_with_restarts_changes_nothing(spark, scratch, data_root):
    from hourscope.sources.inputs import read_table

    calendar = read_table(spark, f"{data_root}/sf0.01", "fiscal_calendar")
    postings = read_table(spark, f"{data_root}/sf0.01", "pay_hours")
    src, out = f"{scratch}/landing", f"{scratch}/closed"
    # The newest quarter lands first, so most later arrivals belong to periods already emitted.
    cuts = postings.approxQuantile("posting_id", [0.25, 0.5, 0.75], 0.001)
    for i, (low, high) in enumerate(zip([cuts[2], None, *cuts[:2]], [None, *cuts], strict=True)):
        part = postings if low is None else postings.where(F.col("posting_id") > low)
        part = part if high is None else part.where(F.col("posting_id") <= high)
        part.coalesce(1).write.parquet(f"{src}/{i}")
        start_closed_periods(spark, f"{src}/*", calendar, out).awaitTermination()
    pieces = sorted(map(tuple, read_closed_periods(spark, out).collect()), key=str)
    whole_dir = f"{scratch}/whole"
    start_closed_periods(spark, f"{src}/*", calendar, whole_dir).awaitTermination()
    whole = sorted(map(tuple, read_closed_periods(spark, whole_dir).collect()), key=str)
    assert pieces == whole
    assert sum(r[3] + r[4] for r in whole) == postings.select("posting_id").distinct().count()
    closed = spark.read.parquet(f"{out}/closed")
    assert closed.groupBy("fiscal_year", "fiscal_period").agg(F.countDistinct("batch_id").alias("n")).where("n > 1").isEmpty()
