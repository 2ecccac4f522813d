"""CSV binding by header name, quality reasons, plan shape and the one-pass catch-up."""

from __future__ import annotations

import importlib

import pytest
from pyspark.sql import functions as F

from ordermart.jobs import inputs
from ordermart.operators import facts, quality
from ordermart.plans import loads
from ordermart.plans.warehouse import Warehouse
from ordermart.sources import tables
from ordermart.schemas import INCREMENT_FEED, ORDER_FEED

HEADER = "id,date_time,city_id,city_name,customer_id,first_name,last_name,item_id,item_name,quantity,payment_amount"


def test_quarantine_reasons_follow_rule_order(spark):
    # Planted faults in made-up rows.
    rows = [
        (None, None, 1, "a", 1, "b", "c", 1, "d", 1, None),
        (2, None, None, "a", 1, "b", "c", 1, "d", 1, None),
        (3, None, 1, "a", 1, "b", "c", 1, "d", 1, None),
        (4, None, 1, "x" * 101, 1, "b" * 101, "c", 1, "d", 1, None),
    ]
    df = spark.createDataFrame(rows, ORDER_FEED).withColumn(
        "date_time", F.when(F.col("id") >= 3, F.lit("2022-06-14 00:00:00").cast("timestamp_ntz"))
    )
    got = sorted((r.id or 0, r.reason) for r in quality.quarantined_rows(df).collect())
    assert got == [(0, "null_id"), (2, "null_date_time"), (4, "too_long_city_name")]


def test_one_pass_catch_up_equals_loading_files_in_order(spark, data_root, tmp_path):
    folder = f"{data_root}/sf0.001"
    dates = ["20220615", "20220616", "20220617"]
    wh = Warehouse(spark, str(tmp_path / "seq"))
    loads.backfill(wh, tables.order_snapshot(spark, folder), "snapshot", "2022-06-14")
    for date in dates:
        rows = tables.increment_file(spark, folder, date)
        name = rows.select("file_name").first()[0]
        loads.apply_increment(wh, rows.drop("landed_at"), name, f"{date[:4]}-{date[4:6]}-{date[6:]}")
    sequential = sorted(tuple(r) for r in loads.sales_fact(wh).collect())

    staged = inputs.staged_increments(spark, folder).filter(F.col("business_date") <= F.lit("2022-06-17").cast("date"))
    net = facts.net_sales(staged, batch=["business_date"])
    keys = facts.batch_date_keys(staged, batch=["business_date"])
    one_pass = facts.fact_after_batches(inputs.backfill_fact(spark, folder), net, keys, "business_date")
    assert sorted(tuple(r) for r in one_pass.collect()) == sequential
