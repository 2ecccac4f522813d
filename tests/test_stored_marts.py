"""What loads leave behind in stored tables that were filled before, on small made-up batches."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from ordermart.jobs import dimensions as dimension_jobs
from ordermart.operators import calendar
from ordermart.plans import legacy, loads
from ordermart.plans.warehouse import LEGACY, Warehouse
from tests.conftest import rows_of


def _stamps(spark, *seconds: int):
    rows = [(dt.datetime(2022, 6, 13) + dt.timedelta(seconds=s),) for s in seconds]
    return spark.createDataFrame(rows, "ts timestamp_ntz")


def test_legacy_facts_keep_rows_at_other_times(spark, tmp_path):
    wh = Warehouse(spark, str(tmp_path / "wh"), LEGACY)
    wh.create("mart", "f_activity")
    day = 19156 * 86400  # a Monday
    schema = "activity_id long, date_id long, click_number long"
    legacy.load_fact(wh, "f_activity", spark.createDataFrame([(1, day, 5), (2, day, 6), (1, day + 60, 7)], schema))
    second = spark.createDataFrame([(1, day, 9), (1, day + 7 * 86400, 1)], schema)
    for _ in range(2):
        legacy.load_fact(wh, "f_activity", second)
        got = sorted(tuple(r) for r in wh.read("mart", "f_activity").drop("part_key").collect())
        assert got == [(1, day, 9), (1, day + 60, 7), (1, day + 7 * 86400, 1)]


def test_calendars_only_grow(spark, tmp_path):
    wh = Warehouse(spark, str(tmp_path / "wh"), LEGACY)
    wh.create("mart", "d_calendar")
    legacy.extend_calendar(wh, _stamps(spark, 0, 60))
    wh.replace("mart", "d_calendar", wh.read("mart", "d_calendar").withColumn("month_name", F.lit("kept")))
    for _ in range(2):
        legacy.extend_calendar(wh, _stamps(spark, 60, 86400))
        assert sorted(r.month_name for r in wh.read("mart", "d_calendar").collect()) == ["June", "kept", "kept"]
    batches = _stamps(spark, 0, 1).withColumn("b", F.lit(1)).union(_stamps(spark, 1, 2).withColumn("b", F.lit(2)))
    held = calendar.date_keys(_stamps(spark, 0), "ts")
    found = calendar.calendar_rows_by_batch(held, batches, "b", "ts").select("b", F.col("date_id") % 60)
    assert rows_of(found) == [(1, 1), (2, 2)]


def test_categories_keep_ids_and_take_the_latest_name(spark, tmp_path):
    wh = Warehouse(spark, str(tmp_path / "wh"), LEGACY)
    wh.create("mart", "d_category")

    def prices(*rows):
        made = [(i, dt.datetime(2022, 6, day), category, name) for i, (day, category, name) in enumerate(rows)]
        df = spark.createDataFrame(made, "id long, date_time timestamp_ntz, category_id long, category_name string")
        return df.withColumn("day", F.to_date("date_time"))

    dimension_jobs.load_categories(wh, prices((1, 7, "pots"), (1, 7, "late"), (2, 5, "pans"), (2, 7, "Pots ")))
    assert rows_of(wh.read("mart", "d_category")) == [(1, 7, "Pots "), (2, 5, "pans")]
    third = prices((3, 1, "cups"), (3, 5, None))
    for _ in range(2):
        dimension_jobs.load_categories(wh, third)
        assert rows_of(wh.read("mart", "d_category")) == [(1, 7, "Pots "), (2, 5, None), (3, 1, "cups")]
