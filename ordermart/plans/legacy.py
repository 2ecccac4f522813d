"""The legacy warehouse: three feeds staged, four dimensions, three daily facts.

The older layout stages the order, site-activity and market-research feeds
under their own schemas, keeps a compact calendar fed by every feed's
timestamps, and loads daily sales, activity and research facts. The price
feed is declared but not loaded.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordermart.functions import partition_key
from ordermart.operators import calendar, dimensions, facts, quality
from ordermart.operators.dimensions import CITY, CUSTOMER, ITEM
from ordermart.operators.staging import without_copies
from ordermart.plans.loads import fact_replacement, touched_partitions
from ordermart.plans.warehouse import LEGACY, LoadInterrupted, Warehouse
from ordermart.schemas import (
    ACTIVITY_REQUIRED,
    LEGACY_NAME_LIMIT,
    ORDER_REQUIRED,
    RESEARCH_REQUIRED,
)

LEGACY_ORDER_LIMITS = {c: LEGACY_NAME_LIMIT for c in ("city_name", "first_name", "last_name", "item_name")}

# feed -> (staging table, required columns, text limits)
FEEDS = {
    "order": ("user_order_log", ORDER_REQUIRED, LEGACY_ORDER_LIMITS),
    "activity": ("user_activity_log", ACTIVITY_REQUIRED, {}),
    "research": ("customer_research", RESEARCH_REQUIRED, {}),
}


def stage_feeds(wh: Warehouse, feeds: dict[str, DataFrame], batch: str) -> DataFrame:
    """Stages each feed under its own schema and quarantines its rejected rows.

    Returns one row per feed: ``staged_rows`` (accepted rows, copies once)
    and ``quarantined_rows`` (rejected rows, every copy).
    """
    if wh.layout != LEGACY:
        raise ValueError("legacy feeds load into a legacy warehouse")
    wh.ensure()
    counts = []
    for feed, df in feeds.items():
        table, required, limits = FEEDS[feed]
        tagged = quality.with_rejection_reason(df, required, limits)
        wh.overwrite_partition("staging", f"{table}_rejects", batch, tagged.filter(F.col("reason").isNotNull()))
        wh.overwrite("staging", table, without_copies(tagged.filter(F.col("reason").isNull()).drop("reason")))
        staged = wh.read("staging", table).count()
        quarantined = wh.read("staging", f"{table}_rejects").filter(F.col("batch") == batch).count()
        counts.append((feed, staged, quarantined))
    return wh.spark.createDataFrame(counts, "feed string, staged_rows bigint, quarantined_rows bigint")


def backfill(
    wh: Warehouse,
    feeds: dict[str, DataFrame],
    prices: DataFrame | None,
    batch: str,
    stop_after: str | None = None,
) -> DataFrame:
    """Rebuilds the legacy mart from the staged feeds; returns the daily sales fact.

    The compact calendar takes the timestamps of the staged orders, of all
    activity and price rows and of the research figures. The mart is emptied
    first, so running the load again after a failure leaves nothing of the
    failed run. ``stop_after`` stops it once the named fact is written, to
    rehearse such a failure.
    """
    stage_feeds(wh, feeds, batch)
    wh.reset_mart()
    orders = wh.read("staging", "user_order_log")
    activity = wh.read("staging", "user_activity_log")
    research = wh.read("staging", "customer_research")
    for spec in (ITEM, CITY, CUSTOMER):
        members = dimensions.first_seen(orders, spec.key, spec.attrs)
        wh.overwrite("mart", spec.table, dimensions.assign_surrogate_ids(members, [spec.key]))
    stamps = [(orders, "date_time"), (activity, "date_time"), (research, "date_id")]
    if prices is not None:
        stamps.append((prices, "date_time"))
    wh.overwrite("mart", "d_calendar", calendar.compact_calendar_rows(calendar.observed_timestamps(*stamps)))
    # The mart was emptied above, so each fact is written straight from its batch;
    # the research fact holds the sums just stored, which lie by week already.
    # Each is planned only when its turn comes: a table is read as it was when its plan was made.
    for table, rows, placed in (
        ("f_daily_sales", lambda: facts.daily_sales(orders), False),
        ("f_activity", lambda: facts.activity_clicks(activity), False),
        ("f_research", lambda: facts.research_sales(wh.read("mart", "f_daily_sales")), True),
    ):
        wh.overwrite("mart", table, rows().withColumn("part_key", partition_key("date_id")), placed)
        if table == stop_after:
            raise LoadInterrupted(f"stopped after {table}")
    return wh.read("mart", "f_daily_sales").drop("part_key")


def load_fact(wh: Warehouse, table: str, rows: DataFrame) -> None:
    """Loads a batch's rows into a legacy fact: stored rows at the batch's ``date_id`` values go, all others stay."""
    _load_facts(wh, {table: rows}, rows)


def _load_facts(wh: Warehouse, batch: dict[str, DataFrame], keyed: DataFrame) -> None:
    """Loads rows into several facts as one commit; ``keyed`` holds the ``date_id`` values to replace in each."""
    keys = keyed.select("date_id").distinct()
    parts = touched_partitions(keys)
    if parts:
        added = {table: rows.withColumn("part_key", partition_key("date_id")) for table, rows in batch.items()}
        wh.replace_all([fact_replacement(wh, table, rows, keys, parts) for table, rows in added.items()])


def load_new_orders(wh: Warehouse, orders: DataFrame, batch: str) -> None:
    """Loads newly arrived order files into a filled legacy mart.

    Members and timestamps that the mart has not seen are appended to its
    dimensions; stored members stay as they are. Then the daily sales and
    research facts change in one commit: rows at the batch's timestamps give
    way to the batch's sums, rows at other times of the same day survive. The
    activity fact belongs to another feed and is left alone. Loading a batch
    again, also after a failure at any step, ends in the same mart.
    """
    stage_feeds(wh, {"order": orders}, batch)
    staged = wh.read("staging", "user_order_log")
    for spec in (ITEM, CITY, CUSTOMER):
        members = dimensions.first_seen(staged, spec.key, spec.attrs)
        fresh = dimensions.unseen_members(members, wh.read("mart", spec.table), spec.key)
        first = wh.next_id(spec.table)
        wh.append("mart", spec.table, dimensions.assign_surrogate_ids(fresh, [spec.key], start=first - 1))
    extend_calendar(wh, calendar.observed_timestamps((staged, "date_time")))
    sales = facts.daily_sales(staged)
    _load_facts(wh, {"f_daily_sales": sales, "f_research": facts.research_sales(sales)}, sales)


def fact_rows(wh: Warehouse) -> DataFrame:
    """All rows of the three legacy facts under common columns; those that a fact lacks are null."""
    columns = {
        "f_daily_sales": {"quantity": "quantity", "amount": "payment_amount"},
        "f_activity": {"activity_id": "activity_id", "quantity": "click_number"},
        "f_research": {"quantity": "quantity", "amount": "amount"},
    }
    types = {"item_id": "bigint", "customer_id": "bigint", "activity_id": "bigint", "quantity": "bigint",
             "amount": "decimal(10,2)"}
    parts = []
    for table, own in columns.items():
        if table != "f_activity":
            own = own | {"item_id": "item_id", "customer_id": "customer_id"}
        values = [(F.col(own[c]) if c in own else F.lit(None)).cast(t).alias(c) for c, t in types.items()]
        parts.append(wh.read("mart", table).select(F.lit(table).alias("table_name"), "date_id", *values))
    return parts[0].union(parts[1]).union(parts[2])


def extend_calendar(wh: Warehouse, timestamps: DataFrame) -> None:
    """Appends the compact calendar rows that ``timestamps`` (column ``ts``) add; stored rows never change."""
    wh.append("mart", "d_calendar", calendar.new_compact_calendar_rows(wh.read("mart", "d_calendar"), timestamps))


def retype_columns(df: DataFrame, changes: dict[str, str]) -> DataFrame:
    """Retypes columns in place; integer day keys become timestamps through their text.

    ``changes`` maps a column to its new type name. A column going from an
    integer to a timestamp is read as ``yyyyMMdd`` text (a day key such as
    20220614) and becomes midnight of that day; other columns are cast.
    """
    out = df
    for column, dtype in changes.items():
        current = df.schema[column].dataType.simpleString()
        value = F.col(column)
        if dtype.startswith("timestamp") and current in ("int", "bigint", "smallint"):
            value = F.to_timestamp_ntz(value.cast("string"), F.lit("yyyyMMdd"))
            if dtype == "timestamp":
                value = value.cast("timestamp")
        else:
            value = value.cast(dtype)
        out = out.withColumn(column, value)
    return out
