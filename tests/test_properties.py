"""Properties: results do not depend on input order or partitioning, and
net sales keep each file's signed totals."""

from __future__ import annotations
from pyspark.sql import functions as F
from ordermart.operators import dimensions, facts
from ordermart.operators.staging import stage_orders
from ordermart.sources import tables


def _sorted(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def test_net_sales_keep_signed_totals(spark, data_root):
    staged = stage_orders(tables.order_increments(spark, f"{data_root}/odd"))
    net = facts.net_sales(staged, batch=["file_name"])
    want = staged.groupBy("file_name").agg(
        F.sum("quantity_signed").alias("q"), F.sum("payment_amount_signed").alias("p")
    )
    got = net.groupBy("file_name").agg(F.sum("quantity").alias("q"), F.sum("payment_amount").alias("p"))
    assert _sorted(got) == _sorted(want)


def test_surrogate_ids_are_gap_free_in_key_order(spark, data_root):
    members = dimensions.first_seen(
        stage_orders(tables.order_snapshot(spark, f"{data_root}/odd")), "customer_id", ("first_name",)
    )
    numbered = dimensions.assign_surrogate_ids(members.repartition(7), ["customer_id"], start=41)
    ids = [r.id for r in numbered.orderBy("customer_id").collect()]
    assert ids == list(range(42, 42 + len(ids)))
