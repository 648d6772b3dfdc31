"""The warehouse of one extract folder: dimensions, key lookups and facts.

A :class:`Warehouse` builds each table at most once and hands out lazy
DataFrames.  Dimensions are pinned by a checkpoint while their surrogate keys
are assigned, so facts and reports that read them re-use the stored rows
instead of re-running the dimension plans.  Reports over several facts store
the lookups and facts once (``prepare_facts``) and read the stored rows.
"""

from __future__ import annotations

import datetime as _dt
import os
from concurrent.futures import ThreadPoolExecutor
from dataclasses import replace
from functools import cached_property

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from procurelake.functions.columns import UNKNOWN_SK
from procurelake.operators.lookups import bounded_broadcast
from procurelake.plans import calendar, dimensions, facts
from procurelake.plans.facts import LAYOUTS
from procurelake.sources.folders import FolderTable
from procurelake.sources.readers import Sources, source_version
from procurelake.sources.sinks import TableStore


def default_load_ts() -> _dt.datetime:
    return _dt.datetime.now(_dt.timezone.utc).replace(tzinfo=None, microsecond=0)


class Warehouse:
    def __init__(self, sources: Sources, load_ts: _dt.datetime | None = None,
                 run_id: str | None = None, store: TableStore | None = None):
        self.sources = sources
        self.store = store
        self._facts_stored = False
        self._measured: dict[str, tuple[DataFrame, DataFrame]] = {}
        self.spark = sources.spark
        self.load_ts = load_ts or default_load_ts()
        self.run_id = run_id or self.load_ts.strftime("%Y%m%dT%H%M%S")

    def load(self, df: DataFrame, table: str, **record) -> DataFrame:
        """``df`` as a new stored version of ``table``; as it is without a store."""
        if self.store is None:
            return df
        if table in LAYOUTS:
            return self.stored_fact(table).replace(df, source=self.source_version)
        return self.store.load(df, table, **record)

    def stored_fact(self, name: str) -> FolderTable:
        """The table of full reloads of a fact."""
        return FolderTable(self.store, name, replace(LAYOUTS[name], group=()))

    @cached_property
    def source_version(self) -> str:
        """Changes when any source file does."""
        return source_version(self.spark, self.sources.base_dir)

    def keep(self, df: DataFrame, table: str) -> DataFrame:
        """``df`` as stored intermediate rows; as it is without a store."""
        return df if self.store is None else self.store.keep(df, table)

    # ---- dimensions -------------------------------------------------------
    @cached_property
    def dim_vendor(self) -> DataFrame:
        return dimensions.dim_vendor(self.sources)

    @cached_property
    def dim_product(self) -> DataFrame:
        return dimensions.dim_product(self.sources)

    @cached_property
    def dim_employee(self) -> DataFrame:
        return dimensions.dim_employee(self.sources)

    @cached_property
    def dim_date(self) -> DataFrame:
        return calendar.dim_date(self.spark)

    @cached_property
    def locations(self) -> DataFrame:
        return self.sources.raw("warehouse_locations")

    def prepare(self, *names: str) -> "Warehouse":
        """Build the named tables (default: the three key lookups) side by side.

        A dimension build is a handful of small Spark jobs (its keys are
        assigned over a checkpoint) and a lookup adds the newest extract
        date; the builds do not depend on each other, so they are submitted
        from separate threads (which carry the caller's job group and other
        local properties) and share the cluster instead of queueing.
        """
        todo = [n for n in (names or ("vendor_keys", "item_keys", "employee_keys"))
                if n not in self.__dict__]
        if len(todo) > 1:
            build = inheritable_thread_target(self.spark)(lambda n: getattr(self, n))
            with ThreadPoolExecutor(max_workers=len(todo)) as pool:
                list(pool.map(build, todo))
        for n in todo:
            getattr(self, n)
        return self

    def joinable(self, name: str) -> DataFrame:
        """A lookup or dimension to join facts to: sent to every executor unless it is too large.

        Sent ahead, it leaves the fact's rows where they are; otherwise each
        lookup would shuffle the whole fact once more.
        """
        table = getattr(self, name)
        if self._measured.get(name, (None,))[0] is not table:
            self._measured[name] = (table, bounded_broadcast(table))
        return self._measured[name][1]

    # ---- id -> surrogate key lookups over the newest master extract -------
    def _lookup(self, table: str, id_col: str, code_col: str, dim: DataFrame,
                bk: str, sk: str, extra: tuple[str, ...] = ()) -> DataFrame:
        latest = self.sources.latest(table).dropDuplicates([id_col])
        current = dim.where(F.col("is_current")).select(
            F.col(bk).alias(code_col), F.col(sk))
        return (latest.select(id_col, code_col, *extra)
                .join(current, code_col, "left")
                .withColumn(sk, F.coalesce(F.col(sk), F.lit(UNKNOWN_SK).cast("long"))))

    @cached_property
    def vendor_keys(self) -> DataFrame:
        """vendor_id -> vendor_code, vendor_sk for vendors of the newest extract."""
        return self._lookup("vendor_master", "vendor_id", "vendor_code",
                            self.dim_vendor, "vendor_bk", "vendor_sk")

    @cached_property
    def item_keys(self) -> DataFrame:
        """item_id -> item_code, item_category, product_sk for the newest items."""
        return self._lookup("item_master", "item_id", "item_code", self.dim_product,
                            "product_bk", "product_sk", ("item_category",))

    @cached_property
    def employee_keys(self) -> DataFrame:
        """employee_id -> employee_sk for employees of the newest extract."""
        return self._lookup("employees", "employee_id", "employee_code",
                            self.dim_employee, "employee_bk", "employee_sk")

    # ---- facts ------------------------------------------------------------
    def prepare_facts(self, build: bool = True) -> "Warehouse":
        """Have the dimensions and the four facts stored, for reports that join them.

        Tables stored from the same source files are read as they are; only
        missing ones are built, side by side.  Their rows are stored as they
        come: reports read whole facts, so a shuffle into folders by month
        would gain them nothing.  Without ``build`` missing facts
        are not stored: a report that reads each fact once then computes just
        the facts and columns it needs.
        """
        def each(work, names) -> None:
            if names:
                with ThreadPoolExecutor(max_workers=len(names)) as pool:
                    list(pool.map(inheritable_thread_target(self.spark)(work), names))

        def dimension(name: str) -> None:
            path = self.store.keep_once(lambda: getattr(self, name), name, self.source_version)
            self.__dict__[name] = self.spark.read.parquet(path)

        def lookup(name: str) -> None:
            self.__dict__[name] = self.keep(getattr(self, name), name)

        def fact(name: str) -> None:
            path = self.store.keep_once(lambda: getattr(self, name), f"whole/{name}", self.source_version)
            self.__dict__[name] = self.spark.read.parquet(path)
            self.store.record(name, os.path.basename(path), None, self.store.loaded(self.__dict__[name]))

        def stored(name: str) -> DataFrame | None:
            state = self.stored_fact(name).state()
            if state is not None and state["source"] == self.source_version:
                return self.stored_fact(name).rows()
            path = self.store.kept(f"whole/{name}", self.source_version)
            return None if path is None else self.spark.read.parquet(path)

        if self.store is not None and not self._facts_stored:
            found = {name: stored(name) for name in LAYOUTS}
            missing = [name for name, rows in found.items() if rows is None]
            each(dimension, ["dim_vendor", "dim_product", "dim_employee"])
            self.__dict__.update({name: rows for name, rows in found.items() if rows is not None})
            if missing:
                self.prepare()
                each(lookup, ["vendor_keys", "item_keys", "employee_keys"])
                if build:
                    each(fact, missing)
            self._facts_stored = build or not missing
        return self

    @cached_property
    def fact_ap_invoice(self) -> DataFrame:
        return facts.fact_ap_invoice(self)

    @cached_property
    def fact_purchase_order(self) -> DataFrame:
        return facts.fact_purchase_order(self)

    @cached_property
    def fact_requisition(self) -> DataFrame:
        return facts.fact_requisition(self)

    @cached_property
    def fact_inventory_receipt(self) -> DataFrame:
        return facts.fact_inventory_receipt(self)
