"""The scheduled run over catalog tables, and today's date."""

from __future__ import annotations

import datetime as dt
import os
import time

import pytest
from pyspark.sql import functions as F

from hourscope import schemas
from hourscope.config import DEFAULT_CONFIG
from hourscope.plans.published import publish_reports
from hourscope.plans.refresh import refresh_frame
from hourscope.sources.catalog import CatalogNames, publish_table, read_catalog_inputs
from hourscope.sources.inputs import read_inputs


def rows_of(df):
    return sorted(map(tuple, df.collect()), key=str)


@pytest.fixture()
def names(spark, scratch, data_root):
    key = os.path.basename(scratch).replace("-", "_").lower()
    found = CatalogNames(f"f_{key}", f"o_{key}", f"c_{key}", f"r_{key}.rates")
    for name, schema in schemas.INPUT_SCHEMAS.items():
        table = found.input_table(name)
        spark.sql(f"CREATE DATABASE IF NOT EXISTS {table.partition('.')[0]} LOCATION '{scratch}/{name}'")
        spark.catalog.createTable(table, path=f"{data_root}/sf0.001/{name}.parquet", source="parquet", schema=schema)
    spark.sql(f"CREATE DATABASE r_{key} LOCATION '{scratch}/reports'")
    return found


def test_published_reports_equal_a_run_over_files_and_are_replaced(spark, scratch, data_root, names):
    got = publish_reports(spark, names, output_dir=f"{scratch}/out")
    today = DEFAULT_CONFIG.as_of_today(spark)
    wanted = refresh_frame(spark, read_inputs(spark, f"{data_root}/sf0.001"), today)
    first = rows_of(got)
    assert got.columns[0] == "as_of" and {r[0] for r in first} == {today.as_of}
    assert rows_of(got.drop("as_of")) == rows_of(wanted)
    assert rows_of(publish_reports(spark, names, output_dir=f"{scratch}/out")) == first
    assert rows_of(spark.table(names.published)) == first


def test_wrong_inputs_stop_the_run_and_keep_the_published_table(spark, scratch, names):
    published = rows_of(publish_table(spark.createDataFrame([(1, "kept")], "id int, v string"), names.published, f"{scratch}/out"))
    hours, owners = names.input_table("pay_hours"), names.input_table("owner_map")
    wrong = spark.table(hours).withColumn("actual_hours", F.col("actual_hours").cast("double")).drop("site").limit(5)
    spark.sql(f"DROP TABLE {hours}")
    spark.sql(f"DROP TABLE {owners}")
    wrong.write.option("path", f"{scratch}/wrong").saveAsTable(hours)
    with pytest.raises(ValueError) as error:
        publish_reports(spark, names, output_dir=f"{scratch}/out")
    for fault in (f"{owners} is missing", "site is missing", "actual_hours is double, not decimal(18,2)"):
        assert fault in str(error.value)
    assert rows_of(spark.table(names.published)) == published


def test_a_failed_write_and_other_columns_keep_the_published_table(spark, scratch, names):
    rows = spark.createDataFrame([(1, "a"), (2, "b")], "id int, v string")
    publish_table(rows, names.published, f"{scratch}/it's out")
    broken = rows.withColumn("v", F.when(F.col("id") == 2, F.raise_error(F.lit("stopped"))).otherwise(F.col("v")))
    with pytest.raises(Exception, match="stopped"):
        publish_table(broken, names.published, f"{scratch}/it's out")
    with pytest.raises(ValueError):
        publish_table(rows.select("id"), names.published, f"{scratch}/it's out")
    assert rows_of(spark.table(names.published)) == [(1, "a"), (2, "b")]
    publish_table(rows.limit(0), names.published, f"{scratch}/it's out")
    assert spark.table(names.published).count() == 0


def test_columns_that_are_not_declared_do_not_matter(spark, scratch, names):
    table = names.input_table("units")
    units = spark.table(table).withColumn("note", F.lit("x"))
    spark.sql(f"DROP TABLE {table}")
    units.write.option("path", f"{scratch}/units").saveAsTable(table)
    assert read_catalog_inputs(spark, names).units.columns == schemas.UNITS.names


def test_today_follows_the_session_and_not_the_machine(spark, monkeypatch):
    zone = spark.conf.get("spark.sql.session.timeZone")
    try:
        found = {}
        for session in ("Pacific/Kiritimati", "Etc/GMT+12"):
            spark.conf.set("spark.sql.session.timeZone", session)
            for machine in ("Asia/Tokyo", "America/Los_Angeles"):
                monkeypatch.setenv("TZ", machine)
                time.tzset()
                found.setdefault(session, set()).add(DEFAULT_CONFIG.as_of_today(spark).as_of)
        # The two session zones are 26 hours apart.
        assert max(found["Pacific/Kiritimati"]) - min(found["Etc/GMT+12"]) >= dt.timedelta(days=1)
        assert all(len(days) == 1 for days in found.values())
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
        monkeypatch.undo()
        time.tzset()
