"""Saved tables, partition replace, posting merges and ingestion accounting."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from builders import hours_row
from hourscope import schemas
from hourscope.plans import ingest
from hourscope.plans.ingest import upsert_pay_hours
from hourscope.sources.ingest import read_quarantine, validate_casual_hours, validate_pay_hours, write_validated
from hourscope.sources.merge import merge_deliveries
from hourscope.sources.saved import partition_folder, read_saved, save_table


TABLE = "id long, fiscal_year int, v string"


def _rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_saving_again_leaves_only_the_new_rows(spark, scratch):
    path = f"{scratch}/t"
    save_table(spark.createDataFrame([(1, 2024, "a"), (2, 2025, "b"), (5, None, "n")], TABLE), path, ["fiscal_year"])
    saved = save_table(spark.createDataFrame([(3, 2025, "c")], TABLE), path, ["fiscal_year"])
    assert saved.columns == ["id", "fiscal_year", "v"]
    assert _rows(saved) == _rows(spark.read.parquet(path).select(*saved.columns)) == [(3, 2025, "c")]
    assert save_table(spark.createDataFrame([], TABLE), path, ["fiscal_year"]).count() == 0


def test_tables_without_partitions_are_replaced_too(spark, scratch):
    path = f"{scratch}/one table"
    assert read_saved(spark, path, TABLE) is None
    assert save_table(spark.createDataFrame([], TABLE), path).count() == 0
    for _ in range(2):
        assert _rows(save_table(spark.createDataFrame([(1, 2024, "a"), (1, 2024, "a")], TABLE), path)) == [(1, 2024, "a")] * 2
    assert save_table(spark.createDataFrame([], TABLE), path).count() == 0


def test_partition_replace_keeps_other_partitions(spark, scratch):
    path = f"{scratch}/t"
    save_table(spark.createDataFrame([(1, 2024, "a"), (2, 2025, "b"), (3, 2026, "c")], TABLE), path, ["fiscal_year"])
    folders = [partition_folder(fiscal_year=y) for y in (2025, 2026)]
    saved = save_table(spark.createDataFrame([(9, 2025, "z")], TABLE), path, ["fiscal_year"], within=folders)
    assert _rows(saved) == [(1, 2024, "a"), (9, 2025, "z")]


def test_a_failed_write_leaves_the_earlier_rows(spark, scratch):
    path = f"{scratch}/t"
    rows = spark.createDataFrame([(1, 2024, "a"), (2, 2025, "b")], TABLE)
    save_table(rows, path, ["fiscal_year"])
    broken = rows.withColumn("v", F.when(F.col("id") == 2, F.raise_error(F.lit("stopped"))).otherwise(F.col("v")))
    with pytest.raises(Exception, match="stopped"):
        save_table(broken, path, ["fiscal_year"])
    assert _rows(read_saved(spark, path, TABLE)) == _rows(rows)


def test_a_read_error_is_not_taken_for_a_missing_table(spark):
    with pytest.raises(Exception, match="nosuchstore"):
        read_saved(spark, "nosuchstore://bucket/t", TABLE)


def _feed(spark, rows):
    return spark.createDataFrame(rows, schemas.PAY_HOURS)


def _brute_force_merge(rows):
    latest = {}
    for r in sorted(rows, key=lambda r: r[9].date()):
        latest[r[0]] = r
    return sorted(latest.values())


def _day(d):
    return dt.datetime(2026, 9, d, 10)


def test_merge_keeps_newest_delivery_per_posting(spark, scratch):
    day = _day
    rows = [hours_row(101, 8, posted=day(1)), hours_row(101, 4, posted=day(2))]
    corrected = list(rows[0])
    corrected[6], corrected[9] = rows[0][6] * 2, day(3)
    moved = list(rows[1])
    moved[3], moved[9] = 2025, day(4)
    feed = rows + [tuple(corrected), rows[1], tuple(moved)]
    target = f"{scratch}/hours"
    merged = merge_deliveries(spark, target, _feed(spark, feed), F.to_date("posted_at"))
    assert sorted(tuple(r) for r in merged.collect()) == _brute_force_merge(feed)


def test_merge_in_several_runs_equals_one_run_and_reruns_change_nothing(spark, scratch):
    rows = [hours_row(101 + i % 5, i, posted=dt.datetime(2026, 9, 1 + i % 20, 8)) for i in range(60)]
    rows += rows[:7]  # re-sent copies, made up for the test
    feed = _feed(spark, rows)
    once = merge_deliveries(spark, f"{scratch}/once", feed, F.to_date("posted_at"))
    staged = f"{scratch}/staged"
    for cut in (dt.date(2026, 9, 5), dt.date(2026, 9, 12), None):
        part = feed if cut is None else feed.where(F.to_date("posted_at") <= F.lit(cut))
        merge_deliveries(spark, staged, part, F.to_date("posted_at"))
    again = merge_deliveries(spark, staged, feed, F.to_date("posted_at"))
    assert sorted(tuple(r) for r in once.collect()) == sorted(tuple(r) for r in again.collect())
    assert again.count() == 60


def test_merge_takes_the_rest_of_a_day_older_days_and_same_day_corrections(spark, scratch):
    morning, evening, older = (hours_row(101, h, posted=p) for h, p in (
        (8, dt.datetime(2026, 9, 5, 8)), (4, dt.datetime(2026, 9, 5, 20)), (2, dt.datetime(2026, 9, 1, 8))))
    corrected = list(morning)
    corrected[6], corrected[9] = morning[6] * 2, dt.datetime(2026, 9, 5, 21)
    target = f"{scratch}/hours"
    for rows in ([morning], [evening, tuple(corrected)], [older], [morning]):
        merged = merge_deliveries(spark, target, _feed(spark, rows), F.to_date("posted_at"))
    assert sorted(tuple(r) for r in merged.collect()) == sorted([tuple(corrected), evening, older])
    before = merged.inputFiles()
    again = merge_deliveries(spark, target, _feed(spark, [older, evening]), F.to_date("posted_at"))
    assert again.inputFiles() == before


def test_upsert_reads_only_files_it_has_not_merged(spark, scratch, monkeypatch):
    feed = f"{scratch}/data/pay_hours.parquet"
    first, second = hours_row(101, 8), hours_row(101, 4)
    _feed(spark, [first]).coalesce(1).write.parquet(feed)
    assert [tuple(r) for r in upsert_pay_hours(spark, f"{scratch}/data", output_dir=f"{scratch}/out").collect()] == [first]
    _feed(spark, [second]).coalesce(1).write.mode("append").parquet(feed)
    read = []
    monkeypatch.setattr(ingest, "merge_deliveries", lambda s, t, rows, by: read.append(rows.count()) or merge_deliveries(s, t, rows, by))
    for _ in range(2):
        merged = upsert_pay_hours(spark, f"{scratch}/data", output_dir=f"{scratch}/out")
        assert sorted(tuple(r) for r in merged.collect()) == sorted([first, second])
    assert read == [1]


def test_ingest_accounts_for_every_distinct_row(spark, scratch, data_root):
    from hourscope.sources.inputs import read_table as read_input

    calendar = read_input(spark, f"{data_root}/sf0.001", "fiscal_calendar")
    good = hours_row(101, 8)
    # Deliberately broken rows, made up for the test.
    bad = [
        (900001, "0000100", "100", None, 5, 101, None, None, None, dt.datetime(2026, 9, 1)),
        (900002, "0000100", "100", 2099, 5, 101, None, None, None, dt.datetime(2026, 9, 1)),
        (900003, "0000100", "100", 2026, 5, 999, None, None, None, dt.datetime(2026, 9, 1)),
        (900004, None, "100", 2026, 5, 101, None, None, None, dt.datetime(2026, 9, 1)),
        (900005, " 0000100", None, 2026, 5, 101, None, None, None, dt.datetime(2026, 9, 1)),
    ]
    raw = _feed(spark, [good, good] + bad)
    checked = validate_pay_hours(raw, calendar)
    reasons = {r.posting_id: r.reject_reason for r in checked.collect()}
    assert reasons == {good[0]: None, 900001: "missing_period", 900002: "unknown_period", 900003: "bad_hour_code",
                       900004: "missing_cost_center", 900005: "missing_site"}
    accepted = write_validated(checked, f"{scratch}/pay")
    quarantine = read_quarantine(spark, f"{scratch}/pay", schemas.PAY_HOURS)
    assert [tuple(r) for r in accepted.collect()] == [good]
    assert {r.posting_id: r.reject_reason for r in quarantine.collect()} == {i: r for i, r in reasons.items() if r}


def test_casual_ingest_rejects_orphans(spark, data_root):
    from hourscope.sources.inputs import read_table as read_input

    calendar = read_input(spark, f"{data_root}/sf0.001", "fiscal_calendar")
    units = spark.createDataFrame([(10, 1000, "100")], schemas.UNITS)
    rows = [(10, 1, "0000100", "999", 2026, 5, None, None, 1), (11, 1, "0000100", "100", 2026, 5, 1, None, None),
            (10, 2, "0000100", "100", 2026, 5, None, None, None)]
    raw = spark.createDataFrame(
        [tuple(None if v is None else v for v in r) for r in rows],
        "unit_id long, employee_id long, cost_center string, site string, fiscal_year int, fiscal_period int, "
        "productive_hours int, sick_hours int, overtime_hours int",
    ).select(*[F.col(f.name).cast(f.dataType) for f in schemas.CASUAL_HOURS.fields])
    got = {(r.unit_id, r.employee_id): r.reject_reason for r in validate_casual_hours(raw, units, calendar).collect()}
    assert got == {(10, 1): None, (11, 1): "unknown_unit", (10, 2): "no_measures"}


def test_job_folders_stay_between_applications_and_follow_the_source(spark, scratch):
    from hourscope.sources.workspace import checkpoint_dir, job_dir, source_key

    # Spark's own folder is new in each application; a job's tables must not be under it.
    assert not job_dir(spark, "reports").startswith(checkpoint_dir(spark))
    source = f"{scratch}/feed"
    _feed(spark, [hours_row(101, 8)]).coalesce(1).write.parquet(source)
    key = source_key(spark, source)
    _feed(spark, [hours_row(101, 4)]).coalesce(1).write.mode("append").parquet(source)
    assert source_key(spark, source) == key
    _feed(spark, [hours_row(101, 2)]).coalesce(1).write.mode("overwrite").parquet(source)
    assert source_key(spark, source) != key
