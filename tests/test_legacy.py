"""The legacy mart: all three facts and the compact calendar after one backfill, and again after a rerun."""

from __future__ import annotations

from datetime import datetime
from decimal import Decimal

from ordermart.jobs import calendar, legacy
from ordermart.plans import legacy as legacy_plans
from ordermart.plans.warehouse import LEGACY, Warehouse
from ordermart.sources import tables


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def test_legacy_mart_tables(spark, data_root, tmp_path):
    folder = f"{data_root}/sf0.001"
    wh = Warehouse(spark, str(tmp_path / "legacy"), LEGACY)
    feeds = {
        "order": tables.order_snapshot(spark, folder),
        "activity": tables.activity_log(spark, folder),
        "research": tables.customer_research(spark, folder),
    }
    for _ in range(2):
        legacy_plans.backfill(wh, feeds, tables.price_log(spark, folder), "snapshot")
        assert _rows(wh.read("mart", "f_activity").drop("part_key")) == _rows(legacy.activity_clicks(spark, folder))
        assert _rows(wh.read("mart", "f_research").drop("part_key")) == _rows(legacy.research_sales(spark, folder))
        assert _rows(wh.read("mart", "d_calendar")) == _rows(calendar.extend_compact_calendar(spark, folder))


def test_new_orders_replace_only_their_timestamps(spark, tmp_path):
    """Made-up orders: one sale is corrected, one of the same day stays, one timestamp and its members are new."""

    def orders(*rows):
        columns = (
            "id int, date_time timestamp_ntz, city_id int, city_name string, customer_id int, first_name string, "
            "last_name string, item_id int, item_name string, quantity bigint, payment_amount decimal(10,2)"
        )
        full = [(i, datetime(2022, 5, 2, hour), 1, "c", who, "f", "l", item, name, n, Decimal(n))
                for i, hour, who, item, name, n in rows]
        return spark.createDataFrame(full, columns)

    clicks = spark.createDataFrame(
        [(1, datetime(2022, 5, 2, 9), 5, 7, 4)],
        "id int, date_time timestamp_ntz, action_id bigint, customer_id bigint, quantity bigint",
    )
    research = spark.createDataFrame([], "id int, date_id timestamp_ntz, category_id int, geo_id int, sales_qty int, sales_amt decimal(14,2)")
    wh = Warehouse(spark, str(tmp_path / "orders"), LEGACY)
    first = orders((1, 9, 7, 1, "pen", 2), (2, 9, 8, 1, "pen", 3), (3, 10, 7, 1, "pen", 5))
    legacy_plans.backfill(wh, {"order": first, "activity": clicks, "research": research}, None, "first")
    batch = orders((4, 9, 7, 1, "quill", 6), (4, 9, 7, 1, "quill", 6), (5, 11, 9, 2, "ink", 1), (6, 9, None, 1, "pen", 9))
    for _ in range(2):
        legacy_plans.load_new_orders(wh, batch, "second")
        rows = legacy_plans.fact_rows(wh).collect()
        for table in ("f_daily_sales", "f_research"):
            sales = sorted((r.customer_id, r.item_id, r.quantity, int(r.amount)) for r in rows if r.table_name == table)
            assert sales == [(7, 1, 5, 5), (7, 1, 6, 6), (9, 2, 1, 1)]
        assert [(r.activity_id, r.quantity) for r in rows if r.table_name == "f_activity"] == [(5, 4)]
        items = wh.read("mart", "d_item").select("id", "item_id", "item_name")
        assert _rows(items) == [(1, 1, "pen"), (2, 2, "ink")]
        assert wh.read("mart", "d_customer").count() == 3
        assert wh.read("mart", "d_calendar").count() == 3
        assert wh.read("staging", "user_order_log_rejects").where("batch = 'second'").count() == 1
