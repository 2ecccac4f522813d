"""Dimension jobs: first-seen members, change detection, upserts and ids."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ordermart.jobs.inputs import (
    FIRST_INCREMENT_DATE,
    SNAPSHOT_DATE,
    new_warehouse,
    staged_increment_file,
    staged_increments,
    staged_snapshot,
    valid_sql,
)
from ordermart.operators import dimensions as dims
from ordermart.operators.dimensions import CATEGORY, CITY, CUSTOMER, ITEM, DimensionSpec
from ordermart.plans.warehouse import LEGACY, Warehouse
from ordermart.sources import tables

# The first increment that renames cities.
CITY_RENAME_DATE = "20220701"


def backfilled_dimension(spark: SparkSession, tables_dir: str, spec: DimensionSpec) -> DataFrame:
    """A dimension as the snapshot backfill writes it: first-seen members, ids 1..n by key."""
    members = dims.first_seen(staged_snapshot(spark, tables_dir), spec.key, spec.attrs)
    return dims.assign_surrogate_ids(members, [spec.key]).select("id", spec.key, *spec.attrs)


def _batch_first_seen(spark: SparkSession, tables_dir: str, spec: DimensionSpec, date: str) -> DataFrame:
    return dims.first_seen(staged_increment_file(spark, tables_dir, date), spec.key, spec.attrs)


def first_seen_customers(spark: SparkSession, tables_dir: str) -> DataFrame:
    return dims.first_seen(staged_snapshot(spark, tables_dir), CUSTOMER.key, CUSTOMER.attrs)


def first_seen_items(spark: SparkSession, tables_dir: str) -> DataFrame:
    return dims.first_seen(staged_snapshot(spark, tables_dir), ITEM.key, ITEM.attrs)


def first_seen_cities(spark: SparkSession, tables_dir: str) -> DataFrame:
    return dims.first_seen(staged_snapshot(spark, tables_dir), CITY.key, CITY.attrs)


def changed_customers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Known customers whose first-seen attributes changed, nulls compared safely."""
    dim = first_seen_customers(spark, tables_dir)
    incoming = _batch_first_seen(spark, tables_dir, CUSTOMER, FIRST_INCREMENT_DATE)
    return dims.changed_members(dim, incoming, CUSTOMER.key, CUSTOMER.attrs).select(
        CUSTOMER.key, *CUSTOMER.attrs
    )


def changed_customers_compat(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The historic change detection: plain inequality, blind to changes to or from null."""
    dim = first_seen_customers(spark, tables_dir)
    incoming = _batch_first_seen(spark, tables_dir, CUSTOMER, FIRST_INCREMENT_DATE)
    changed = dims.changed_members(dim, incoming, CUSTOMER.key, CUSTOMER.attrs, null_safe=False)
    return changed.select(CUSTOMER.key, *CUSTOMER.attrs)


def changed_items(spark: SparkSession, tables_dir: str) -> DataFrame:
    dim = first_seen_items(spark, tables_dir)
    incoming = _batch_first_seen(spark, tables_dir, ITEM, FIRST_INCREMENT_DATE)
    changed = dims.changed_members(dim, incoming, ITEM.key, ITEM.attrs)
    return changed.select(
        ITEM.key, F.col("_old_item_name").alias("old_item_name"), F.col("item_name").alias("new_item_name")
    )


def unseen_customers(spark: SparkSession, tables_dir: str) -> DataFrame:
    dim = first_seen_customers(spark, tables_dir)
    incoming = _batch_first_seen(spark, tables_dir, CUSTOMER, FIRST_INCREMENT_DATE)
    return dims.unseen_members(incoming, dim, CUSTOMER.key)


def update_matched_customers(spark: SparkSession, tables_dir: str) -> DataFrame:
    dim = backfilled_dimension(spark, tables_dir, CUSTOMER)
    incoming = _batch_first_seen(spark, tables_dir, CUSTOMER, FIRST_INCREMENT_DATE)
    return dims.update_matched(dim, incoming, CUSTOMER.key, CUSTOMER.attrs)


def assign_surrogate_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Backfilled customers numbered 1..n by key, then the batch's new customers n+1...."""
    dim = backfilled_dimension(spark, tables_dir, CUSTOMER)
    incoming = _batch_first_seen(spark, tables_dir, CUSTOMER, FIRST_INCREMENT_DATE)
    fresh = dims.unseen_members(incoming, dim, CUSTOMER.key)
    numbered = dims.assign_surrogate_ids(fresh, [CUSTOMER.key], start=dims.next_id_base(dim))
    return dim.select(CUSTOMER.key, "id").unionByName(numbered.select(CUSTOMER.key, "id"))


def _upsert_job(spark: SparkSession, tables_dir: str, spec: DimensionSpec, date: str) -> DataFrame:
    """The stored dimension after the backfill and one day's upsert."""
    wh = new_warehouse(spark, spec.table)
    wh.overwrite("mart", spec.table, backfilled_dimension(spark, tables_dir, spec))
    stored = wh.read("mart", spec.table)
    wh.replace("mart", spec.table, dims.upsert(stored, staged_increment_file(spark, tables_dir, date), spec)[0])
    return wh.read("mart", spec.table)


def upsert_customers(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _upsert_job(spark, tables_dir, CUSTOMER, FIRST_INCREMENT_DATE)


def upsert_items(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _upsert_job(spark, tables_dir, ITEM, FIRST_INCREMENT_DATE)


def upsert_cities(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _upsert_job(spark, tables_dir, CITY, CITY_RENAME_DATE)


def upsert_categories(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The stored category dimension after the price feed: the name of each category's earliest observation."""
    return _loaded_categories(spark, tables.price_log(spark, tables_dir).withColumn("day", F.lit("all")))


def category_dim_after_price_batches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The stored category dimension after loading the price feed day by day: latest names, lasting ids."""
    return _loaded_categories(spark, tables.price_log(spark, tables_dir).withColumn("day", F.to_date("date_time")))


def _loaded_categories(spark: SparkSession, prices: DataFrame) -> DataFrame:
    wh = new_warehouse(spark, "categories", LEGACY)
    wh.create("mart", CATEGORY.table)
    load_categories(wh, prices)
    return wh.read("mart", CATEGORY.table)


def load_categories(wh: Warehouse, prices: DataFrame) -> None:
    """Loads price observations into the stored categories as if day by day (column ``day``), in one commit."""
    stored = wh.read("mart", CATEGORY.table)
    changes, next_id = dims.batch_changes(stored, prices, CATEGORY, "day", wh.next_id(CATEGORY.table))
    content = dims.with_changes(stored, dims.last_changes(changes, CATEGORY, "day"), CATEGORY)
    wh.replace_all([("mart", CATEGORY.table, content, False)], {CATEGORY.table: next_id})


def loaded_batches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Valid rows of the snapshot and of every pending increment, tagged with batch order."""
    snapshot = staged_snapshot(spark, tables_dir).withColumn(
        "business_date", F.to_date(F.lit(SNAPSHOT_DATE), "yyyyMMdd")
    )
    columns = [
        "business_date", "date_time", "id", "item_id", "item_name", "city_id", "city_name",
        "customer_id", "first_name", "last_name",
    ]
    return snapshot.select(columns).unionByName(staged_increments(spark, tables_dir).select(columns))


def _after_catch_up(spark: SparkSession, tables_dir: str, spec: DimensionSpec) -> DataFrame:
    members = dims.latest_members(loaded_batches(spark, tables_dir), spec, "business_date")
    return dims.assign_surrogate_ids(members, ["first_batch", spec.key]).select("id", spec.key, *spec.attrs)


def customer_dim_after_catch_up(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each customer as the most recently loaded batch containing it first showed it."""
    return _after_catch_up(spark, tables_dir, CUSTOMER)


def city_dim_after_catch_up(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _after_catch_up(spark, tables_dir, CITY)


def item_dim_after_catch_up(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _after_catch_up(spark, tables_dir, ITEM)



def _first_seen_sql(source: str, key: str, attrs: tuple[str, ...]) -> str:
    order = ", ".join(["date_time", "id", *[f"{a} NULLS FIRST" for a in attrs]])
    cols = ", ".join(attrs)
    return f"""(
    SELECT {key}, {cols} FROM (
        SELECT {key}, {cols}, row_number() OVER (PARTITION BY {key} ORDER BY {order}) AS rn FROM {source}
    ) r WHERE rn = 1
)"""


_SNAPSHOT_VALID = f"(SELECT DISTINCT * FROM order_snapshot WHERE {valid_sql()})"


def _batch_valid(date: str) -> str:
    return (
        f"(SELECT DISTINCT * FROM order_increments WHERE {valid_sql(with_status=True)} "
        f"AND file_name LIKE '{date}%')"
    )


FIRST_SEEN_CUSTOMERS_SQL = "SELECT * FROM " + _first_seen_sql(_SNAPSHOT_VALID, CUSTOMER.key, CUSTOMER.attrs)
FIRST_SEEN_ITEMS_SQL = "SELECT * FROM " + _first_seen_sql(_SNAPSHOT_VALID, ITEM.key, ITEM.attrs)
FIRST_SEEN_CITIES_SQL = "SELECT * FROM " + _first_seen_sql(_SNAPSHOT_VALID, CITY.key, CITY.attrs)

_CUSTOMER_PAIR_SQL = f"""
WITH d AS {_first_seen_sql(_SNAPSHOT_VALID, CUSTOMER.key, CUSTOMER.attrs)},
b AS {_first_seen_sql(_batch_valid(FIRST_INCREMENT_DATE), CUSTOMER.key, CUSTOMER.attrs)}"""

CHANGED_CUSTOMERS_SQL = _CUSTOMER_PAIR_SQL + """
SELECT b.* FROM b JOIN d USING (customer_id)
WHERE d.first_name IS DISTINCT FROM b.first_name OR d.last_name IS DISTINCT FROM b.last_name
   OR d.city_id IS DISTINCT FROM b.city_id"""

CHANGED_CUSTOMERS_COMPAT_SQL = _CUSTOMER_PAIR_SQL + """
SELECT b.* FROM b JOIN d USING (customer_id)
WHERE d.first_name <> b.first_name OR d.last_name <> b.last_name OR d.city_id <> b.city_id"""

UNSEEN_CUSTOMERS_SQL = _CUSTOMER_PAIR_SQL + """
SELECT b.* FROM b WHERE customer_id NOT IN (SELECT customer_id FROM d)"""

UPDATE_MATCHED_CUSTOMERS_SQL = _CUSTOMER_PAIR_SQL + """
SELECT row_number() OVER (ORDER BY d.customer_id) AS id, d.customer_id,
       CASE WHEN c.customer_id IS NULL THEN d.first_name ELSE c.first_name END AS first_name,
       CASE WHEN c.customer_id IS NULL THEN d.last_name ELSE c.last_name END AS last_name,
       CASE WHEN c.customer_id IS NULL THEN d.city_id ELSE c.city_id END AS city_id
FROM d LEFT JOIN (
    SELECT b.* FROM b JOIN d USING (customer_id)
    WHERE d.first_name IS DISTINCT FROM b.first_name OR d.last_name IS DISTINCT FROM b.last_name
       OR d.city_id IS DISTINCT FROM b.city_id
) c USING (customer_id)"""

ASSIGN_SURROGATE_IDS_SQL = _CUSTOMER_PAIR_SQL + """
SELECT customer_id, row_number() OVER (ORDER BY customer_id) AS id FROM d
UNION ALL
SELECT customer_id, (SELECT count(*) FROM d) + row_number() OVER (ORDER BY customer_id) AS id
FROM b WHERE customer_id NOT IN (SELECT customer_id FROM d)"""

CHANGED_ITEMS_SQL = f"""
WITH d AS {_first_seen_sql(_SNAPSHOT_VALID, ITEM.key, ITEM.attrs)},
b AS {_first_seen_sql(_batch_valid(FIRST_INCREMENT_DATE), ITEM.key, ITEM.attrs)}
SELECT item_id, d.item_name AS old_item_name, b.item_name AS new_item_name
FROM b JOIN d USING (item_id) WHERE d.item_name IS DISTINCT FROM b.item_name"""


CATEGORY_DIM_AFTER_PRICE_BATCHES_SQL = """
WITH daily AS (
    SELECT category_id, CAST(date_time AS DATE) AS day, category_name,
           row_number() OVER (PARTITION BY category_id, CAST(date_time AS DATE)
                              ORDER BY date_time, id, category_name NULLS FIRST) AS n
    FROM price_log
), members AS (
    SELECT category_id, min(day) AS first_day, arg_max(struct_pack(name := category_name), day) AS last
    FROM daily WHERE n = 1 GROUP BY category_id
)
SELECT row_number() OVER (ORDER BY first_day, category_id) AS id, category_id, last.name AS category_name FROM members"""
