"""The load flows of the live warehouse: snapshot backfill and daily increment.

Both persist the staged batch first and read it back, so every later step
works from one materialised batch rather than re-running the extract scan.
Dimensions are written before facts; each step is an overwrite that a rerun
repeats safely.
"""

from __future__ import annotations

import datetime as _dt
import uuid
from collections.abc import Callable
from dataclasses import dataclass, field

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ordermart.functions import partition_key
from ordermart.operators import calendar, dimensions, facts, quality
from ordermart.operators.dimensions import CITY, CUSTOMER, ITEM
from ordermart.operators.staging import stage_orders
from ordermart.plans.warehouse import CODEC, LoadInterrupted, Warehouse, together
from ordermart.schemas import (
    DATE,
    INCREMENT_FEED,
    ORDER_REQUIRED,
    ORDER_TEXT_LIMITS,
    STAGED_INCREMENT,
    STRING,
    struct,
)

FACT = "f_sales"
LEDGER = struct(("file_name", STRING), ("business_date", DATE))


def ledger_path(wh: Warehouse) -> str:
    """The table of increment files that the mart already holds."""
    return wh.path("staging", "applied_increments")


def _stop(step: str, stop_after: str | None) -> None:
    if stop_after == step:
        raise LoadInterrupted(f"stopped after {step}")


def quarantine(wh: Warehouse, rows: DataFrame, batch: str, table: str = "user_order_log_rejects",
               required=None, limits=ORDER_TEXT_LIMITS) -> None:
    """Keeps a batch's rejected rows, replacing what an earlier run of it kept."""
    rejected = quality.quarantined_rows(rows, required or ORDER_REQUIRED, limits)
    wh.overwrite_partition("staging", table, batch, rejected)


def _staged(rows: DataFrame, business_date: _dt.date | str | None) -> DataFrame:
    staged = stage_orders(rows.select([c for c in INCREMENT_FEED.fieldNames() if c in rows.columns]))
    value = F.lit(str(business_date)).cast("date") if business_date else F.lit(None).cast("date")
    return staged.withColumn("business_date", value).select(STAGED_INCREMENT.fieldNames())


def _numbered_by(rows: DataFrame, place: str, first_id: int) -> DataFrame:
    """Fact rows with their partition key, dealt out by column ``place``, and a unique ``id`` from ``first_id`` on.

    They are numbered where they are written, so ids need no shuffle and
    increase within a file, which compresses well.
    """
    placed = rows.withColumn("part_key", partition_key("date_id")).hint("rebalance", F.col(place))
    return placed.withColumn("id", F.lit(first_id) + F.monotonically_increasing_id())


def backfill(
    wh: Warehouse,
    snapshot: DataFrame,
    batch: str = "snapshot",
    business_date: _dt.date | str | None = None,
    stop_after: str | None = None,
) -> DataFrame:
    """Rebuilds the whole star schema from one snapshot extract.

    Stages and quarantines the batch, empties the mart, then writes the
    item, city and customer dimensions (ids 1..n by key), the calendar and
    the line-grain sales fact, and publishes the retention view. Every step
    overwrites its table from the staged batch alone, so a rerun after a
    failure at any point ends in the same mart. Every table the load needs
    is created by its own overwrite. Returns the stored fact.
    """
    wh.recover()
    together(
        lambda: quarantine(wh, snapshot, batch),
        lambda: wh.overwrite("staging", "user_order_log", _staged(snapshot, business_date)),
    )
    staged = wh.read("staging", "user_order_log")
    _stop("staging", stop_after)
    # The new mart holds no increment yet, so a later catch-up must apply every landed file again.
    wh.spark.createDataFrame([], LEDGER).write.mode("overwrite").parquet(ledger_path(wh))
    wh.reset_mart()
    next_ids = {}

    def load_dimension(spec: dimensions.DimensionSpec) -> None:
        members = dimensions.first_seen(staged, spec.key, spec.attrs)
        numbered, count = dimensions.number_rows(members, [spec.key])
        wh.overwrite("mart", spec.table, numbered)
        next_ids[spec.table] = count + 1

    together(
        lambda: wh.overwrite("mart", "d_calendar", calendar.calendar_rows(staged)),
        *[lambda s=spec: load_dimension(s) for spec in (ITEM, CITY, CUSTOMER)],
    )
    _stop("dimensions", stop_after)
    wh.overwrite("mart", FACT, _numbered_by(facts.sales_lines(staged), "part_key", wh.next_id(FACT)), placed=True)
    next_ids[FACT] = _next_after(wh.read("mart", FACT), wh.next_id(FACT))
    wh.set_next_ids(next_ids)
    wh.publish_retention_view()
    return wh.read("mart", FACT)


def _next_after(rows: DataFrame, floor: int) -> int:
    top = rows.agg(F.max("id")).first()[0]
    return max(floor, int(top or 0) + 1)


@dataclass
class PlannedIncrements:
    """What each of several increment files changes in the mart, worked out together and stored.

    ``weeks`` lists the fact partitions that each file touches. ``top_ids``
    has, for each table that a file changes, the largest id it brings in, if any.
    """

    folder: str
    schemas: dict[str, T.StructType] = field(default_factory=dict)
    weeks: dict[str, list[int]] = field(default_factory=dict)
    top_ids: dict[str, dict[str, int | None]] = field(default_factory=dict)

    def next_ids(self, wh: Warehouse, files: list[str]) -> dict[str, int]:
        """The first unused ids once these files are applied."""
        tops = {table: max([top.get(name) or 0 for name in files]) for table, top in self.top_ids.items()}
        return {table: max(wh.next_id(table), top + 1) for table, top in tops.items()}

    def all_rows(self, wh: Warehouse, table: str) -> DataFrame:
        return wh.spark.read.schema(self.schemas[table]).parquet(f"{self.folder}/{table}")

    def rows(self, wh: Warehouse, table: str, file_name: str) -> DataFrame:
        return self.all_rows(wh, table).filter(F.col("file_name") == file_name).drop("file_name")


def plan_increments(wh: Warehouse, staged: DataFrame) -> PlannedIncrements:
    """Plans the load of staged rows of one or more files (``file_name``), to be applied in name order.

    File names begin with the business date. Each step handles all files in
    one job, so that applying a file only writes what it changes.
    """
    plan = PlannedIncrements(f"{wh.root}/_work/increments-{uuid.uuid4().hex}")

    def write(table: str, rows: DataFrame, placed: bool = False) -> DataFrame:
        out = rows if placed else rows.hint("rebalance", F.col("file_name"))
        out.write.partitionBy("file_name").option("compression", CODEC).parquet(f"{plan.folder}/{table}")
        plan.schemas[table] = rows.schema
        return plan.all_rows(wh, table)

    def plan_dimension(spec: dimensions.DimensionSpec) -> None:
        changes, _ = dimensions.batch_changes(
            wh.read("mart", spec.table), staged, spec, "file_name", wh.next_id(spec.table)
        )
        stored = write(spec.table, changes)
        plan.top_ids[spec.table] = dict(map(tuple, stored.groupBy("file_name").agg(F.max("id")).collect()))

    def plan_fact() -> None:
        net = facts.net_sales(staged, batch=["file_name"]).drop("date_time")
        stored = write(FACT, _numbered_by(net, "file_name", wh.next_id(FACT)), placed=True)
        found = stored.groupBy("file_name").agg(F.collect_set("part_key").alias("weeks"), F.max("id").alias("top"))
        files = found.collect()
        plan.weeks.update((r.file_name, sorted(r.weeks)) for r in files)
        plan.top_ids[FACT] = {r.file_name: r.top for r in files}

    def plan_calendar() -> None:
        write("d_calendar", calendar.calendar_rows_by_batch(wh.read("mart", "d_calendar"), staged, "file_name"))

    wh.state()
    together(plan_fact, plan_calendar, *[lambda s=spec: plan_dimension(s) for spec in (ITEM, CUSTOMER, CITY)])
    return plan


def apply_planned(
    wh: Warehouse,
    plan: PlannedIncrements,
    file_name: str,
    stop_after: str | None = None,
    record: Callable[[], object] = lambda: None,
    more: bool = False,
) -> bool:
    """Applies one planned file, then calls ``record``; returns whether it had loadable rows.

    Changed dimensions and the fact are committed together, so a load stopped
    part way is either finished by ``Warehouse.recover`` or not visible.
    Calendar rows are only ever added, and a rerun adds only keys still
    missing, so their append needs no commit. With ``more`` files to follow,
    a changed dimension is written once a file; ``Warehouse.recover`` ends the run.
    """
    parts = plan.weeks.get(file_name)
    if not parts:
        record()
        return False
    _stop("staging", stop_after)
    changes = []
    for spec in (ITEM, CUSTOMER, CITY):
        if file_name in plan.top_ids[spec.table]:
            changed = plan.rows(wh, spec.table, file_name)
            changes.append(("mart", spec.table, dimensions.with_changes(wh.read("mart", spec.table), changed, spec), False))
    added = plan.rows(wh, FACT, file_name)
    changes.append(fact_replacement(wh, FACT, added, added.select("date_id"), parts))
    new_days = plan.rows(wh, "d_calendar", file_name)
    wh.replace_all(
        changes,
        plan.next_ids(wh, [file_name]),
        stop_after="work" if stop_after == "d_calendar" else stop_after,
        beside=[lambda: wh.append("mart", "d_calendar", new_days)],
        record=record,
        more=more,
    )
    return True


def apply_at_once(wh: Warehouse, plan: PlannedIncrements) -> None:
    """Applies every planned file in one commit; the mart ends as after applying them one by one."""
    parts = sorted({week for weeks in plan.weeks.values() for week in weeks})
    if not parts:
        return
    changes = []
    for spec in (ITEM, CUSTOMER, CITY):
        if plan.top_ids[spec.table]:
            last = dimensions.last_changes(plan.all_rows(wh, spec.table), spec, "file_name")
            changes.append(("mart", spec.table, dimensions.with_changes(wh.read("mart", spec.table), last, spec), False))
    net = plan.all_rows(wh, FACT)
    keys = net.groupBy("date_id").agg(F.max("file_name").alias("file_name"))
    added = net.join(keys, ["date_id", "file_name"], "left_semi")
    changes.append(fact_replacement(wh, FACT, added, keys, parts))
    new_days = plan.all_rows(wh, "d_calendar").drop("file_name")
    wh.replace_all(changes, plan.next_ids(wh, list(plan.weeks)), beside=[lambda: wh.append("mart", "d_calendar", new_days)])


def apply_increment(
    wh: Warehouse,
    rows: DataFrame,
    batch: str,
    business_date: _dt.date | str | None = None,
    stop_after: str | None = None,
) -> bool:
    """Loads one daily increment into the mart; returns whether it had loadable rows.

    Stages the batch (signing refunds), upserts the item, customer and city
    dimensions, appends unseen calendar keys, and rewrites only the fact
    partitions the batch touches: the rows at its exact ``date_id`` values
    are replaced by its net rows, other times of those days survive.
    """
    wh.ensure()
    wh.recover()
    together(
        lambda: quarantine(wh, rows, batch),
        lambda: wh.overwrite("staging", "user_order_log", _staged(rows, business_date)),
    )
    staged = wh.read("staging", "user_order_log").withColumn("file_name", F.lit(batch))
    return apply_planned(wh, plan_increments(wh, staged), batch, stop_after)


def fact_replacement(
    wh: Warehouse, table: str, rows: DataFrame, keys: DataFrame, parts: list[int]
) -> tuple[str, str, DataFrame, bool]:
    """The change that replaces a fact's rows at the batch ``keys`` by ``rows``.

    Only the partitions in ``parts`` (those holding the keys) are read and
    rewritten: their rows at other ``date_id`` values survive, and rows at
    the batch's keys give way to ``rows``. The result is meant for
    ``Warehouse.replace_all`` with partition overwrite.
    """
    schema, _ = wh.spec("mart", table)
    columns = schema.fieldNames()
    current = wh.read_partitions("mart", table, parts).filter(F.col("part_key").isin(parts))
    survivors = facts.surviving_rows(current, keys)
    return ("mart", table, survivors.select(columns).unionByName(rows.select(columns)), True)


def touched_partitions(keys: DataFrame) -> list[int]:
    """The fact partitions holding a batch's keys; a handful per daily batch."""
    return [r[0] for r in keys.select(partition_key("date_id")).distinct().collect()]


def sales_fact(wh: Warehouse) -> DataFrame:
    """The stored sales fact with the report columns."""
    return wh.read("mart", FACT).select(facts.SALES_COLUMNS)
