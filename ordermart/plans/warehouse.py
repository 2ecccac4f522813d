"""Parquet storage of the staging and mart namespaces.

A warehouse is a folder with a ``staging`` and a ``mart`` namespace, one
Parquet table per sub-folder. Facts are partitioned by week (``part_key``,
the day number of the week's Monday) so that a daily load rewrites only the
weeks it touches; dimensions and the calendar are unpartitioned.

Parquet has no ``UPDATE`` or ``DELETE``, so every change that depends on a
table's own content is written in two steps: the new content goes to a work
table, a commit marker is recorded, and only then is the table overwritten
from the work table. If the overwrite is interrupted, ``recover`` finishes
it from the intact work table before anything else writes the table.

A run of many commits need not copy a whole table each time: its new content
may stay in the work table, where reads find it, and the next change is then
written back to the table's own folder. ``recover`` ends such a run.
"""

from __future__ import annotations

import json
import re
from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ordermart import schemas as S

LIVE = "live"
LEGACY = "legacy"


def _with(schema: T.StructType, *fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType(schema.fields + [T.StructField(n, t, True) for n, t in fields])


def rejects_schema(feed: T.StructType) -> T.StructType:
    """A quarantine table: the rejected row, its batch and the rule it broke."""
    return _with(feed, ("reason", S.STRING), ("batch", S.STRING))


# (namespace, table) -> (schema, partition column or None)
LIVE_TABLES: dict[tuple[str, str], tuple[T.StructType, str | None]] = {
    ("staging", "user_order_log"): (S.STAGED_INCREMENT, None),
    ("staging", "user_order_log_rejects"): (rejects_schema(S.INCREMENT_FEED), "batch"),
    ("mart", "d_item"): (S.D_ITEM, None),
    ("mart", "d_city"): (S.D_CITY, None),
    ("mart", "d_customer"): (S.D_CUSTOMER, None),
    ("mart", "d_calendar"): (S.D_CALENDAR, None),
    ("mart", "f_sales"): (S.F_SALES, "part_key"),
}

LEGACY_TABLES: dict[tuple[str, str], tuple[T.StructType, str | None]] = {
    ("staging", "user_order_log"): (S.ORDER_FEED, None),
    ("staging", "user_order_log_rejects"): (rejects_schema(S.ORDER_FEED), "batch"),
    ("staging", "user_activity_log"): (S.ACTIVITY_FEED, None),
    ("staging", "user_activity_log_rejects"): (rejects_schema(S.ACTIVITY_FEED), "batch"),
    ("staging", "customer_research"): (S.RESEARCH_FEED, None),
    ("staging", "customer_research_rejects"): (rejects_schema(S.RESEARCH_FEED), "batch"),
    ("staging", "price_log"): (S.PRICE_FEED, None),
    ("mart", "d_item"): (S.D_ITEM_LEGACY, None),
    ("mart", "d_city"): (S.D_CITY, None),
    ("mart", "d_customer"): (S.D_CUSTOMER, None),
    ("mart", "d_category"): (S.D_CATEGORY, None),
    ("mart", "d_calendar"): (S.D_CALENDAR_COMPACT, None),
    ("mart", "f_daily_sales"): (S.F_DAILY_SALES, "part_key"),
    ("mart", "f_activity"): (S.F_ACTIVITY, "part_key"),
    ("mart", "f_research"): (S.F_RESEARCH, "part_key"),
}

RETENTION_VIEW = "f_customer_retention"

# Stored tables take less room than with Spark's default codec; every content is written at least once, changes twice.
CODEC = "zstd"

# Characters that Spark writes as %XX in the folder name of a partition.
_ESCAPED = re.compile(r"[\x00-\x1f\x7f\"#%'*/:=?\\{\[\]^]")


def together(*steps: Callable[[], object]) -> list:
    """Runs independent Spark jobs at the same time and returns their results; fails if one of them does.

    A daily load has many small jobs, which leave most of a cluster idle one by one.
    """
    if len(steps) < 2:
        return [step() for step in steps]
    with ThreadPoolExecutor(len(steps)) as pool:
        return [job.result() for job in [pool.submit(step) for step in steps]]


class LoadInterrupted(RuntimeError):
    """A load stopped on request after a named step."""


class Warehouse:
    """The staging and mart tables of one warehouse folder."""

    def __init__(self, spark: SparkSession, root: str, layout: str = LIVE):
        self.spark = spark
        self.root = root.rstrip("/")
        self.layout = layout
        self.tables = LIVE_TABLES if layout == LIVE else LEGACY_TABLES
        self._state: dict | None = None

    # -- locations -------------------------------------------------------
    def path(self, namespace: str, table: str) -> str:
        return f"{self.root}/{namespace}/{table}"

    def work_path(self, namespace: str, table: str) -> str:
        return f"{self.root}/_work/{namespace}.{table}"

    def spec(self, namespace: str, table: str) -> tuple[T.StructType, str | None]:
        return self.tables[(namespace, table)]

    def mart_tables(self) -> list[str]:
        return [t for (ns, t) in self.tables if ns == "mart"]

    # -- reading ---------------------------------------------------------
    def read(self, namespace: str, table: str) -> DataFrame:
        schema, _ = self.spec(namespace, table)
        place = self.work_path if (namespace, table) in self._in_work() else self.path
        return self.spark.read.schema(schema).parquet(place(namespace, table))

    def _in_work(self) -> set[tuple[str, str]]:
        """The whole tables whose committed content still lies in their work table."""
        return {(ns, t) for ns, t, partitions_only in self.state()["pending"] or [] if not partitions_only}

    def read_partitions(self, namespace: str, table: str, values: list[int]) -> DataFrame:
        """The table's partitions of these values; the folders of all others are not even listed."""
        schema, partition = self.spec(namespace, table)
        root = self.path(namespace, table)
        folders = f"{root}/{partition}={{{','.join(map(str, values))}}}"
        try:
            return self.spark.read.schema(schema).option("basePath", root).parquet(folders)
        except AnalysisException:  # none of them exists yet
            return self._empty(namespace, table)

    def exists(self, namespace: str, table: str) -> bool:
        try:
            self.read(namespace, table)
            return True
        except AnalysisException:
            return False

    # -- writing ---------------------------------------------------------
    def _writer(self, df: DataFrame, partition: str | None, mode: str, dynamic: bool):
        writer = df.write.mode(mode).option("compression", CODEC)
        if partition:
            writer = writer.partitionBy(partition).option(
                "partitionOverwriteMode", "dynamic" if dynamic else "static"
            )
        return writer

    def _conformed(self, namespace: str, table: str, df: DataFrame) -> DataFrame:
        """``df`` with the table's columns and types; columns it lacks are null."""
        present = set(df.columns)
        return df.select(
            [(F.col(f.name) if f.name in present else F.lit(None)).cast(f.dataType).alias(f.name)
             for f in self.spec(namespace, table)[0].fields]
        )

    def _prepare(self, namespace: str, table: str, df: DataFrame) -> DataFrame:
        _, partition = self.spec(namespace, table)
        out = self._conformed(namespace, table, df)
        if partition:
            # Rows go to tasks by the partition column alone: a retried task
            # may number its rows anew, but never sends them elsewhere.
            # Adaptive execution splits partitions too large for one task.
            out = out.hint("rebalance", F.col(partition))
        return out

    def overwrite(self, namespace: str, table: str, df: DataFrame, placed: bool = False) -> None:
        """Replaces a table with content that does not read the table itself.

        ``placed`` rows come from a table of the same partitions and are written where they are.
        """
        _, partition = self.spec(namespace, table)
        data = self._conformed(namespace, table, df) if placed else self._prepare(namespace, table, df)
        self._writer(data, partition, "overwrite", dynamic=False).parquet(self.path(namespace, table))

    def overwrite_partitions(self, namespace: str, table: str, df: DataFrame) -> None:
        """Replaces only the partitions present in ``df`` (content independent of the table)."""
        _, partition = self.spec(namespace, table)
        data = self._prepare(namespace, table, df)
        self._writer(data, partition, "overwrite", dynamic=True).parquet(self.path(namespace, table))

    def overwrite_partition(self, namespace: str, table: str, value: str, df: DataFrame) -> None:
        """Replaces the partition of one value by ``df``, which may be empty."""
        _, partition = self.spec(namespace, table)
        data = self._conformed(namespace, table, df).drop(partition)
        folder = _ESCAPED.sub(lambda m: f"%{ord(m[0]):02X}", value)
        self._writer(data, None, "overwrite", dynamic=False).parquet(f"{self.path(namespace, table)}/{partition}={folder}")

    def append(self, namespace: str, table: str, df: DataFrame) -> None:
        _, partition = self.spec(namespace, table)
        data = self._prepare(namespace, table, df)
        self._writer(data, partition, "append", dynamic=False).parquet(self.path(namespace, table))

    def replace(self, namespace: str, table: str, df: DataFrame, partitions_only: bool = False) -> None:
        """Replaces a table (or the partitions in ``df``) with content derived from itself."""
        self.replace_all([(namespace, table, df, partitions_only)])

    def replace_all(
        self,
        changes: list[tuple[str, str, DataFrame, bool]],
        next_ids: dict[str, int] | None = None,
        stop_after: str | None = None,
        beside: Iterable[Callable[[], object]] = (),
        record: Callable[[], object] = lambda: None,
        more: bool = False,
    ) -> None:
        """Replaces several tables as one commit.

        Each new content is written to its work table first. Then a pending
        commit listing every table is recorded, the tables are overwritten
        from their work tables, and the commit is marked done together with
        the updated id sequences. Work tables stay until the next commit of
        their table, so ``recover`` can always finish an interrupted commit.
        ``beside`` holds writes that need no commit and may run along with
        the work tables, and ``record`` is called once all tables are in
        place. ``stop_after`` stops the commit once the named table
        and those before it are overwritten, leaving it pending for ``recover``.
        With ``more`` commits to follow, whole tables stay in their work tables
        and are written by turns there and in place, once a commit; call
        ``recover`` after the last one.
        """
        in_work = self._in_work()

        def write(namespace: str, table: str, df: DataFrame) -> None:
            _, partition = self.spec(namespace, table)
            data = self._prepare(namespace, table, df)
            place = self.path if (namespace, table) in in_work else self.work_path
            self._writer(data, partition, "overwrite", dynamic=False).parquet(place(namespace, table))

        together(*beside, *[lambda c=change: write(*c[:3]) for change in changes])
        if stop_after == "work":
            raise LoadInterrupted("stopped before the commit")
        state = self.state()
        state["next_ids"].update(next_ids or {})
        names = [table for _, table, _, _ in changes]
        unchanged = [p for p in state["pending"] or [] if p[1] not in names]
        state["pending"] = unchanged + [[ns, t, bool(p)] for ns, t, _, p in changes if (ns, t) not in in_work]
        self._save_state(state)
        first = names[: names.index(stop_after) + 1] if stop_after in names else None
        self._finish(state, first, record, more)

    def _finish(
        self,
        state: dict,
        first: list[str] | None = None,
        record: Callable[[], object] = lambda: None,
        more: bool = False,
    ) -> None:
        def copy(namespace: str, table: str, partitions_only: bool) -> None:
            schema, partition = self.spec(namespace, table)
            work = self.spark.read.schema(schema).parquet(self.work_path(namespace, table))
            writer = self._writer(work, partition, "overwrite", dynamic=partitions_only)
            writer.parquet(self.path(namespace, table))

        due = [change for change in state["pending"] or [] if change[2] or not more]
        together(*[lambda c=change: copy(*c) for change in due if first is None or change[1] in first])
        if first is not None:
            raise LoadInterrupted(f"stopped after overwriting {first[-1]}")
        state["pending"] = [change for change in state["pending"] or [] if change not in due] or None
        together(record, lambda: self._save_state(state))

    # -- commit state and id sequences -----------------------------------
    def _state_path(self) -> str:
        return f"{self.root}/_state"

    def _stored_state(self) -> dict | None:
        try:
            rows = self.spark.read.text(self._state_path()).select("value").collect()
        except AnalysisException:
            return None
        return max((json.loads(r.value) for r in rows), key=lambda record: record["version"], default=None)

    def state(self) -> dict:
        """The warehouse's commit state: a pending commit, if any, and next surrogate ids."""
        if self._state is None:
            self._state = self._stored_state() or {"version": 0, "pending": None, "next_ids": {}}
        return self._state

    def _save_state(self, state: dict) -> None:
        """Stores the state in one of two slots by turns, so the last complete record is never overwritten."""
        state = {**state, "version": self.state()["version"] + 1}
        record = self.spark.range(1).select(F.lit(json.dumps(state, sort_keys=True)).alias("value"))
        record.coalesce(1).write.mode("overwrite").text(f"{self._state_path()}/slot={state['version'] % 2}")
        self._state = state

    def _state_exists(self) -> bool:
        return self.state()["version"] > 0

    def recover(self) -> list[str]:
        """Finishes a commit that was interrupted after its work tables were complete."""
        state = self.state()
        pending = [f"{ns}.{t}" for ns, t, _ in state["pending"] or []]
        if pending:
            self._finish(state)
        return pending

    def next_id(self, table: str) -> int:
        """The first unused surrogate id of a table (1 for an empty one)."""
        known = self.state()["next_ids"].get(table)
        if known is not None:
            return int(known)
        namespace = next(ns for ns, t in self.tables if t == table)
        top = self.read(namespace, table).agg(F.max("id")).first()[0]
        return int(top or 0) + 1

    def set_next_ids(self, next_ids: dict[str, int]) -> None:
        state = self.state()
        state["next_ids"].update(next_ids)
        self._save_state(state)

    # -- lifecycle -------------------------------------------------------
    def _empty(self, namespace: str, table: str) -> DataFrame:
        schema, _ = self.spec(namespace, table)
        return self.spark.createDataFrame([], schema)

    def initialize(self) -> None:
        """Creates every table of the layout empty, replacing any earlier one."""
        for namespace, table in self.tables:
            self.overwrite(namespace, table, self._empty(namespace, table))
        self._save_state({"pending": None, "next_ids": {}})

    def create(self, namespace: str, table: str) -> None:
        """Creates one table empty, unless it exists."""
        if not self.exists(namespace, table):
            self.overwrite(namespace, table, self._empty(namespace, table))

    def ensure(self) -> None:
        """Creates the tables of the layout that do not exist yet."""
        if self._state_exists():
            return
        for namespace, table in self.tables:
            self.create(namespace, table)

    def reset_mart(self) -> None:
        """Empties every mart table, facts before dimensions, keeping the schemas."""
        tables = self.mart_tables()
        ordered = [t for t in tables if t.startswith("f_")] + [t for t in tables if not t.startswith("f_")]
        n_facts = sum(t.startswith("f_") for t in tables)
        for group in (ordered[:n_facts], ordered[n_facts:]):
            together(*[lambda t=table: self.overwrite("mart", t, self._empty("mart", t)) for table in group])
        state = self.state()
        if state["pending"]:
            state["pending"] = None
            self._save_state(state)

    def row_counts(self, namespace: str = "mart", names: Iterable[str] | None = None) -> DataFrame:
        """One row per table with its row count, computed in one job."""
        names = list(names or [t for (ns, t) in self.tables if ns == namespace])
        parts = [
            self.read(namespace, t).agg(F.count(F.lit(1)).alias("row_count")).select(
                F.lit(t).alias("table_name"), "row_count"
            )
            for t in names
        ]
        out = parts[0]
        for p in parts[1:]:
            out = out.unionByName(p)
        return out

    # -- views -----------------------------------------------------------
    def publish_retention_view(self, name: str = RETENTION_VIEW, compat: bool = False, lasting: bool = False) -> str:
        """Registers the weekly retention report as a view over the current sales fact.

        The view is stored as SQL text, so every read re-lists the fact's
        files and reflects the loads made after publication. Publishing again
        replaces it. A ``lasting`` view goes to the catalog, where every
        session finds it; give each warehouse a name of its own there. Others
        end with the session.
        """
        from ordermart.plans.views import retention_view_sql

        sql = retention_view_sql(self.path("mart", "f_sales"), compat)
        self.spark.sql(f"CREATE OR REPLACE {'' if lasting else 'TEMPORARY '}VIEW {name} AS {sql}")
        return name
