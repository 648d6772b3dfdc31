"""Facts stored in folders by month and key slot, changed folder by folder.

A row lies in the folder of its month and of its key's slot, a hash.  A load
writes new folders under its own ``dw_run_id`` and then one small record that
lists the folders the table consists of from then on.  A merge reads and
writes only the folders that its keys touch and takes over all others, so its
cost follows the change, not the table; a report over some months reads only
theirs.  Readers of an earlier load keep its folders.  One load of a table
runs at a time.
"""

from __future__ import annotations

import datetime as _dt
import json
import os
import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from procurelake.operators.lookups import bounded_broadcast
from procurelake.operators.merge import DuplicateKeyError, assert_unique_keys
from procurelake.sources.sinks import TableStore

PLACE = ["fact_month", "key_slot"]
RECORD = ("table_name string, loaded_at string, high_water_mark string, source string, row_schema string, "
          "folders array<struct<fact_month:int,key_slot:int,dw_run_id:string,row_count:bigint>>")


@dataclass(frozen=True)
class Layout:
    """Where a fact's rows go: ``keys`` identify a row, ``date_key`` (yyyyMMdd) gives its month.

    ``group`` names the keys whose rows are replaced together, by default each
    row's own.  Raise ``slots`` with the table, so that a folder stays a few
    hundred megabytes.
    """

    keys: tuple[str, ...]
    date_key: str
    group: tuple[str, ...] = ()
    slots: int = 2

    @property
    def by(self) -> list[str]:
        return list(self.group or self.keys)

    def slot(self) -> F.Column:
        return F.pmod(F.xxhash64(*self.by), F.lit(self.slots)).cast("int")

    def placed(self, df: DataFrame) -> DataFrame:
        """``df`` with its folders; rows without a date lie under month 0."""
        month = F.coalesce(F.floor(F.col(self.date_key) / 100), F.lit(0)).cast("int")
        return df.withColumns({"fact_month": month, "key_slot": self.slot()})


@dataclass(frozen=True)
class LoadResult:
    inserted: int
    replaced: int
    rows: int                    # of the whole table afterwards


class FolderTable:
    """One fact of a :class:`TableStore`."""

    def __init__(self, store: TableStore, name: str, layout: Layout):
        self.store, self.name, self.layout = store, name, layout
        self.spark = store.spark
        self.path = os.path.join(store.root, name)
        self._records = os.path.join(store.root, "_folders", name)
        self._own: list[tuple[str, list]] = []     # runs of this object and the folders in use after each

    def state(self):
        """The record of the newest load, or None."""
        if not self.store.exists(self._records):
            return None
        return (self.spark.read.schema(RECORD).option("recursiveFileLookup", "true").parquet(self._records)
                .orderBy(F.desc("loaded_at")).first())

    def mark(self) -> _dt.datetime | None:
        """The change time up to which the newest load holds changes."""
        state = self.state()
        return _dt.datetime.fromisoformat(state["high_water_mark"]) if state and state["high_water_mark"] else None

    def rows(self, months: list[int] | None = None) -> DataFrame:
        """The stored rows, of all months or of some (yyyyMM); only their folders are read."""
        state = self.state()
        if state is None:
            raise LookupError(f"no load of {self.name} is recorded under {self.store.root}")
        return self._read(state, [f for f in state["folders"] if months is None or f["fact_month"] in months])

    def _read(self, state, folders: list) -> DataFrame:
        schema = StructType.fromJson(json.loads(state["row_schema"]))
        placed = schema.add("dw_run_id", "string").add("fact_month", "integer").add("key_slot", "integer")
        if not folders:
            return self.spark.createDataFrame([], placed).drop("dw_run_id", *PLACE)
        paths = [os.path.join(self.path, f"dw_run_id={f['dw_run_id']}", f"fact_month={f['fact_month']}",
                              f"key_slot={f['key_slot']}") for f in folders]
        return (self.spark.read.schema(placed).option("basePath", self.path).parquet(*paths)
                .drop("dw_run_id", *PLACE))

    def _write(self, df: DataFrame) -> tuple[str, list, int]:
        """Write rows into new folders; returns the run, its folders and the number of rows."""
        run, seen = uuid.uuid4().hex, Observation()
        path = os.path.join(self.path, f"dw_run_id={run}")
        (self.layout.placed(df).hint("rebalance", *PLACE).observe(seen, F.count(F.lit(1)).alias("rows"))
         .write.partitionBy(*PLACE).parquet(path))
        if not seen.get["rows"]:
            return run, [], 0
        new = (self.spark.read.schema("fact_month int, key_slot int").parquet(path)
               .groupBy(*PLACE).agg(F.count(F.lit(1)).alias("row_count")).collect())
        return run, [(r["fact_month"], r["key_slot"], run, r["row_count"]) for r in new], seen.get["rows"]

    def _record(self, run: str, schema: StructType, folders: list, mark, source: str | None,
                done: dict[str, int]) -> None:
        now = _dt.datetime.now(_dt.timezone.utc).replace(tzinfo=None).isoformat(sep=" ", timespec="microseconds")
        self.store.record(self.name, run, mark, self.spark.createDataFrame(
            [(None, action, n) for action, n in done.items()], "part string, action string, row_count long"))
        self.spark.createDataFrame(
            [(self.name, now, mark.isoformat() if mark else None, source, schema.json(), folders)], RECORD
        ).coalesce(1).write.parquet(os.path.join(self._records, run))
        self._own.append((run, folders))

    def replace(self, df: DataFrame, mark: _dt.date | None = None, source: str | None = None) -> DataFrame:
        """Store ``df`` as the whole table; returns the stored rows.

        ``source`` names the state of the sources that the rows come from.
        """
        run, folders, rows = self._write(df)
        self._record(run, df.schema, folders, mark, source, {"loaded": rows})
        return self.rows()

    def merge(self, delta: DataFrame, mark: _dt.date | None, groups: DataFrame | None = None) -> LoadResult:
        """Rows of ``delta`` replace stored rows with their keys or join them.

        ``groups`` lists the layout's group keys whose stored rows all go, with
        or without new ones.  ``delta`` and ``groups`` are read several times,
        so pass stored rows; only an empty table reads ``delta`` just once.
        """
        state, by, keys = self.state(), self.layout.by, list(self.layout.keys)
        schema = StructType.fromJson(json.loads(state["row_schema"]))
        if not state["folders"]:
            return self._fill(delta.select(*schema.names), mark)
        assert_unique_keys(delta, keys)
        # These lists are bounded by the number of folders.
        changed = {tuple(r) for r in self.layout.placed(delta).select(*PLACE).distinct().collect()}
        slots = ({slot for _, slot in changed} if groups is None
                 else {r[0] for r in groups.select(self.layout.slot()).distinct().collect()})
        stored = [f for f in state["folders"] if f["key_slot"] in slots]
        held = self.layout.placed(self._read(state, stored))
        # What goes is found by keys alone and is little, so the other rows need no join by key.
        gone = []
        for columns, new in [(keys, delta)] + ([] if groups is None else [(by, groups)]):
            found = held.select(*columns, *PLACE).join(bounded_broadcast(new.select(*columns)), columns, "left_semi")
            gone.append((columns, self.store.keep(found.distinct(), f"{self.name}_gone")))
            changed |= {tuple(r) for r in gone[-1][1].select(*PLACE).distinct().collect()}
        replaced = gone[0][1].select(*keys).distinct().count()
        rest = [tuple(f) for f in state["folders"] if (f["fact_month"], f["key_slot"]) not in changed]
        run, folders = uuid.uuid4().hex, []
        if changed:
            kept = self._read(state, [f for f in stored if (f["fact_month"], f["key_slot"]) in changed])
            for columns, rows in gone:
                kept = kept.join(bounded_broadcast(rows.select(*columns)), columns, "left_anti")
            run, folders, _ = self._write(kept.select(*schema.names).unionByName(delta.select(*schema.names)))
        done = {"inserted": delta.count() - replaced, "replaced": replaced}
        self._record(run, schema, rest + folders, mark, None, done)
        return LoadResult(done["inserted"], done["replaced"], sum(f[3] for f in rest + folders))

    def _fill(self, df: DataFrame, mark: _dt.date | None) -> LoadResult:
        """The first rows of an empty table, recorded only if no key repeats."""
        run, folders, rows = self._write(df)
        if rows:
            path = os.path.join(self.path, f"dw_run_id={run}")
            try:
                assert_unique_keys(self.spark.read.schema(df.schema).parquet(path), list(self.layout.keys))
            except DuplicateKeyError:
                self.store.delete_own(path)
                raise
        self._record(run, df.schema, folders, mark, None, {"inserted": rows, "replaced": 0})
        return LoadResult(rows, 0, rows)

    def drop_old_runs(self, keep: int = 2) -> list[str]:
        """Delete the runs written by this object that none of its last ``keep`` loads uses.

        Earlier readers of those runs must be done.  Runs of other processes are left alone.
        """
        used = {f[2] for _, folders in self._own[-keep:] for f in folders}
        old = [run for run, _ in self._own[:-keep] if run not in used]
        for run in old:
            self.store.delete_own(os.path.join(self.path, f"dw_run_id={run}"))
        self._own = [(run, folders) for run, folders in self._own if run not in old]
        return old
