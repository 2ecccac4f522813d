"""Loads that leave most rows where they lie: removing copies, changing dimensions, storing sums again."""

from __future__ import annotations

import pyarrow.dataset
from pyspark.sql import functions as F

from ordermart.operators import dimensions, facts, quality, staging
from ordermart.plans import loads
from ordermart.plans.warehouse import LEGACY, Warehouse


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def test_only_copied_rows_are_moved(spark, monkeypatch):
    single = spark.range(0, 2000, 1, 4).select("id", F.when(F.col("id") % 3 > 0, F.lit("x")).alias("name"))
    rows = [(5000, None), (5000, None), (5001, "a"), (5001, "b"), (None, "a"), (None, "a")]
    copied = spark.createDataFrame(rows, "id long, name string")
    found = [r.id for r in staging.without_copies(single.union(copied)).collect()]
    assert [i for i in found if i is not None and i < 2000] == list(range(2000))
    expected = _rows(single.union(copied).dropDuplicates())
    assert _rows(staging.without_copies(single.union(copied))) == expected
    monkeypatch.setattr(staging, "MOST_COPIED", 0)
    assert _rows(staging.without_copies(single.union(copied))) == expected


def test_stored_members_stay_in_place(spark, tmp_path):
    stored = spark.range(1, 1001, 1, 4).select("id", F.col("id").alias("item_id"), F.lit("old").alias("item_name"))
    rows = [(None, 7, "new"), (None, 8, None), (1001, 2000, "fresh")]
    spark.createDataFrame(rows, "id long, item_id long, item_name string").coalesce(1).write.parquet(str(tmp_path / "changes"))
    changes = spark.read.parquet(str(tmp_path / "changes"))
    found = [tuple(r) for r in dimensions.with_changes(stored, changes, dimensions.ITEM).collect()]
    names = {7: "new", 8: None}
    assert found == [(i, i, names.get(i, "old")) for i in range(1, 1001)] + [(1001, 2000, "fresh")]


def test_research_fact_holds_the_stored_sums(spark, tmp_path):
    wh = Warehouse(spark, str(tmp_path / "legacy"), LEGACY)
    week = 7 * 86400
    sales = spark.range(40).selectExpr(
        f"id * {week} AS date_id", "id AS item_id", "1L AS customer_id", "id AS quantity", "2.5BD AS payment_amount",
        "CAST(id * 7 AS INT) AS part_key",
    )
    wh.overwrite("mart", "f_daily_sales", sales)
    research = facts.research_sales(wh.read("mart", "f_daily_sales"))
    wh.overwrite("mart", "f_research", research.withColumn("part_key", F.expr("CAST(date_id / 86400 AS INT)")), placed=True)
    stored = wh.read("mart", "f_research").select("date_id", "item_id", "quantity", F.col("amount").cast("double"), "part_key")
    assert _rows(stored) == sorted(((i * week, i, i, 2.5, i * 7) for i in range(40)), key=repr)


def test_fact_rows_are_numbered_where_they_are_written(spark, tmp_path):
    wh = Warehouse(spark, str(tmp_path / "mart"))
    orders = spark.range(0, 400, 1, 4).selectExpr(
        "id", "timestamp_ntz '2022-01-03 00:00:00' + make_dt_interval(id % 7) AS date_time", "1L AS city_id",
        "'c' AS city_name", "id AS customer_id", "'f' AS first_name", "'l' AS last_name", "id AS item_id",
        "'i' AS item_name", "1L AS quantity", "CAST(2.5 AS DECIMAL(10,2)) AS payment_amount",
    )
    fact = loads.backfill(wh, orders)
    rows, ids, lowest, highest = fact.agg(F.count("id"), F.count_distinct("id"), F.min("id"), F.max("id")).first()
    assert rows == ids == highest - lowest + 1 == 400


def test_stored_tables_are_compressed_with_zstd(spark, tmp_path):
    wh = Warehouse(spark, str(tmp_path / "mart"))
    items = spark.range(100).selectExpr("id", "id AS item_id", "'name' AS item_name")
    wh.overwrite("mart", "d_item", items)
    wh.replace("mart", "d_item", wh.read("mart", "d_item").where("id < 50"))
    stored = pyarrow.dataset.dataset(wh.path("mart", "d_item"), format="parquet", exclude_invalid_files=True)
    columns = [f.metadata.row_group(0).column(0) for f in stored.get_fragments() if f.metadata.num_rows]
    assert columns and {c.compression for c in columns} == {"ZSTD"}


def test_a_run_of_commits_writes_a_changed_table_once_each(spark, tmp_path):
    wh = Warehouse(spark, str(tmp_path / "mart"))
    wh.initialize()

    def in_folder() -> int:
        return spark.read.schema(wh.spec("mart", "d_item")[0]).parquet(wh.path("mart", "d_item")).count()

    seen = []
    for n in (1, 2, 3):
        added = spark.range(n, n + 1).selectExpr("id", "id AS item_id", "'name' AS item_name")
        wh.replace_all([("mart", "d_item", wh.read("mart", "d_item").union(added), False)], more=True)
        seen.append((wh.read("mart", "d_item").count(), in_folder()))
    # Every other commit is written to the table's own folder, and none is copied there.
    assert seen == [(1, 0), (2, 2), (3, 2)]
    later = Warehouse(spark, wh.root)
    assert later.read("mart", "d_item").count() == 3
    assert later.recover() == ["mart.d_item"]
    assert in_folder() == later.read("mart", "d_item").count() == 3


def test_orphans_are_found_without_shuffling_the_fact(spark, monkeypatch):
    rows = [(1, 1, 5), (1, 1, 5), (2, 9, 5), (9, 9, 6), (None, 1, 5), (2, 1, 6)]
    fact = spark.createDataFrame(rows, "customer_id long, item_id long, quantity long")
    customers = spark.createDataFrame([(1,), (2,), (2,), (None,)], "customer_id long")
    items = spark.createDataFrame([(1,), (2,)], "item_id long")
    references = [("customer", customers, "customer_id"), ("item", items, "item_id")]
    expected = sorted([(2, 9, 5, "item"), (9, 9, 6, "customer"), (None, 1, 5, "customer")], key=repr)
    found = quality.orphan_rows(fact, references)
    assert _rows(found) == expected
    assert "Exchange hashpartitioning" not in found._jdf.queryExecution().executedPlan().toString()
    monkeypatch.setattr(quality, "MOST_ABSENT", 0)
    assert _rows(quality.orphan_rows(fact, references)) == expected
