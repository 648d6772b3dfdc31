"""Incremental fact loads that carry on from the mark of the load before.

A fact follows its documents: requisitions, orders, posted receipts and
invoices.  Each load reads the stored fact's mark, takes the documents changed
after it, computes their fact rows, and merges those into the stored folders
together with the new mark, the greatest change time among the documents
taken.  With unchanged dimensions the fact then equals a full reload, apart
from load times.

Receipt facts carry running totals per PO line, so a late or back-dated
receipt changes earlier rows too: every PO line that a taken receipt touches
is recomputed over its whole posted history and loses all its old rows.
"""

from __future__ import annotations

import datetime as _dt
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from procurelake.functions.columns import ntz_lit
from procurelake.operators.lookups import prefilter
from procurelake.operators.merge import after_mark, merge_upsert, replace_groups, up_to_mark
from procurelake.plans import facts
from procurelake.sources.folders import FolderTable

# The mark of the earlier load that the single merge jobs start from.
MARK = _dt.datetime(2026, 6, 30)

# Times of three loads in a row: the ends of two days, then no limit.
NIGHTS = (_dt.datetime(2026, 7, 1), _dt.datetime(2026, 7, 2), None)

MERGED_COLUMNS = {
    "fact_ap_invoice": [
        "invoice_bk", "invoice_line_number", "vendor_sk", "product_sk", "invoice_status", "quantity_billed",
        "invoice_line_total", "price_variance", "price_variance_pct", "dw_load_datetime"],
    "fact_purchase_order": [
        "po_bk", "po_line_number", "requisition_bk", "vendor_sk", "product_sk", "quantity_ordered", "po_line_total",
        "price_savings_vs_estimate", "approval_duration_days", "dw_load_datetime"],
    "fact_requisition": [
        "requisition_line_bk", "requisition_bk", "requisition_status", "is_approved", "estimated_line_total",
        "approval_duration_days", "dw_load_datetime"],
    "fact_inventory_receipt": [
        "gr_line_id", "gr_bk", "po_bk", "quantity_this_receipt", "cumulative_qty_received", "quantity_outstanding",
        "receipt_completeness_pct", "delivery_variance_days", "dw_load_datetime"],
}


@dataclass(frozen=True)
class Documents:
    """The documents a fact follows; those with ``statuses`` can change after they were created."""

    table: str
    dated: str
    rows: Callable[..., DataFrame]
    statuses: tuple[str, ...] = ()

    def known(self, wh) -> DataFrame:
        """All documents with their ``change_time``: the later of creation and update, or their date."""
        docs = wh.sources.clean(self.table)
        if self.table == "goods_receipts":
            docs = docs.where(F.col("gr_status") == facts.POSTED)
        time = F.greatest("created_at", "updated_at") if self.statuses else F.col(self.dated).cast("timestamp_ntz")
        return docs.withColumn("change_time", time)

    def known_before(self, wh, until: _dt.datetime | None) -> DataFrame:
        """The documents as they stood at ``until``: later ones are missing, later changes not yet made."""
        docs = self.known(wh)
        if until is None:
            return docs
        docs = docs.where(F.col(self.dated) < ntz_lit(until))
        later = F.col("change_time") >= ntz_lit(until)
        return docs.withColumns({s: F.when(later, "Pending").otherwise(F.col(s)) for s in self.statuses} | (
            {"change_time": F.when(later, F.col(self.dated)).otherwise(F.col("change_time"))} if self.statuses else {}))


DOCUMENTS = {
    "fact_requisition": Documents("requisitions", "created_at", facts.fact_requisition, ("requisition_status",)),
    "fact_purchase_order": Documents("purchase_orders", "po_date", facts.fact_purchase_order),
    "fact_inventory_receipt": Documents("goods_receipts", "receipt_date", facts.receipt_fact_rows),
    "fact_ap_invoice": Documents("invoices", "created_at", facts.fact_ap_invoice, ("invoice_status", "match_status")),
}


# Header columns that no fact reads.
UNREAD = ("notes", "delivery_note", "shipping_address", "rejection_reason", "total_amount", "total_amount_claimed",
          "cost_center_id", "payment_terms", "created_at", "change_time")


def all_rows(wh, fact: str, documents: DataFrame) -> DataFrame:
    """Fact rows of ``documents`` when no others are known."""
    return DOCUMENTS[fact].rows(
        wh, facts.posted_receipt_lines(wh, documents) if fact == "fact_inventory_receipt" else documents)


def touched_po_lines(wh, receipts: DataFrame) -> DataFrame:
    """PO lines holding a line of one of ``receipts``."""
    return (prefilter(wh.sources.raw("goods_receipt_lines"), receipts, "gr_id").join(receipts.select("gr_id"), "gr_id", "left_semi")
            .select("po_line_id").distinct())


def changed_rows(wh, fact: str, taken: DataFrame, seen: DataFrame) -> tuple[DataFrame, DataFrame | None]:
    """Fact rows of the documents ``taken``, and the PO lines whose old rows they replace (receipts).

    ``seen`` holds all documents known at the time, for the histories of PO
    lines.  Receipt lines count once per ``gr_line_id``.  The PO lines are
    stored where there is a store.
    """
    if fact != "fact_inventory_receipt":
        return DOCUMENTS[fact].rows(wh, taken), None
    touched = wh.keep(touched_po_lines(wh, taken), f"{fact}_lines")
    return facts.receipt_fact_rows(wh, facts.posted_receipt_lines(wh, seen, touched), touched), touched


@dataclass(frozen=True)
class NightlyLoad:
    documents: int
    inserted: int
    replaced: int
    rows: int
    mark: _dt.datetime | None


def load_changes(wh, table: FolderTable, fact: str, until: _dt.datetime | None = None) -> NightlyLoad:
    """Merge what changed since the table's stored mark, as known at ``until``.

    The first load of a table takes every document.
    """
    mark, seen, found = table.mark(), DOCUMENTS[fact].known_before(wh, until), Observation()
    # Counting while writing fixes the documents that the mark stands for.
    taken = wh.store.keep(after_mark(seen, "change_time", mark).observe(
        found, F.count(F.lit(1)).alias("documents"), F.max("change_time").alias("mark")).drop(*UNREAD), f"{fact}_documents")
    mark = found.get["mark"] or mark
    if table.state() is None:
        # Every known document was taken; the rows go straight into the table.
        delta, groups = all_rows(wh, fact, taken), None
        table.replace(delta.limit(0))
    else:
        delta, groups = changed_rows(wh, fact, taken, seen)
        delta = wh.store.keep(delta, f"{fact}_delta")
    done = table.merge(delta, mark, groups)
    return NightlyLoad(found.get["documents"], done.inserted, done.replaced, done.rows, mark)


def nightly_fact_loads(wh, folder: str, nights: tuple[_dt.datetime | None, ...] = NIGHTS) -> DataFrame:
    """Load every fact once per night into new tables under ``folder``; what each load did.

    The facts do not depend on each other and are loaded side by side.
    """
    wh.prepare()

    def load(fact: str) -> list[tuple]:
        table = FolderTable(wh.store, f"{folder}/{fact}", facts.LAYOUTS[fact])
        done = []
        for number, until in enumerate(nights, 1):
            done.append((fact, number, *vars(load_changes(wh, table, fact, until)).values()))
            table.drop_old_runs()
        return done

    with ThreadPoolExecutor(max_workers=len(DOCUMENTS)) as pool:
        loads = pool.map(inheritable_thread_target(wh.spark)(load), DOCUMENTS)
        return wh.spark.createDataFrame(
            [row for fact in loads for row in fact], "fact_name string, load_no int, documents long, inserted long, "
                                                     "replaced long, fact_rows long, mark timestamp_ntz")


def _merge(wh, fact: str, mark: _dt.datetime | None) -> DataFrame:
    """Load the fact of the documents up to ``mark``, then merge the later ones.

    Requisitions and invoices count by their last update here.  Without a
    table store both steps are one plan.
    """
    docs = DOCUMENTS[fact]
    known = docs.known(wh).withColumn("change_time", F.col("updated_at" if docs.statuses else docs.dated).cast("timestamp_ntz"))
    early = up_to_mark(known, "change_time", mark)
    prior = all_rows(wh, fact, early)
    if wh.store is not None:
        table = FolderTable(wh.store, f"{fact}_merge", facts.LAYOUTS[fact])
        table.replace(prior, mark=mark)
        mark = table.mark()
    late = after_mark(known, "change_time", mark)
    delta, groups = changed_rows(wh, fact, late, known)
    if wh.store is None:
        merged = (merge_upsert(prior, delta, list(facts.LAYOUTS[fact].keys)) if groups is None
                  else replace_groups(prior, delta, groups))
    else:
        newest = late.agg(F.max("change_time")).first()[0]
        table.merge(wh.store.keep(delta, f"{fact}_delta"), newest or mark, groups)
        merged = table.rows()
    return merged.select(*MERGED_COLUMNS[fact])


def fact_ap_invoice_merge(wh, mark=MARK) -> DataFrame:
    """Upsert the lines of invoices updated after ``mark``."""
    return _merge(wh, "fact_ap_invoice", mark)


def fact_purchase_order_merge(wh, mark=MARK) -> DataFrame:
    """Upsert the lines of orders dated after ``mark``."""
    return _merge(wh, "fact_purchase_order", mark)


def fact_requisition_merge(wh, mark=MARK) -> DataFrame:
    """Upsert the lines of requisitions updated after ``mark``, late corrections too."""
    return _merge(wh, "fact_requisition", mark)


def fact_inventory_receipt_merge(wh, mark=MARK) -> DataFrame:
    """Recompute every PO line with a receipt dated after ``mark``."""
    return _merge(wh, "fact_inventory_receipt", mark)
