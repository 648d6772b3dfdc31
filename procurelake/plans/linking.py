"""Procurement cases: documents linked by their references, grouped into components."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from procurelake.operators.graph import connected_components
from procurelake.sources.readers import Sources

# Document kinds in rank order; a node id is rank * 10^15 + document id.
DOC_TYPES = [("requisition", 1), ("purchase_order", 2), ("goods_receipt", 3), ("invoice", 4)]
RANK_SCALE = 10 ** 15


def _node(rank: int, id_col) -> F.Column:
    c = F.col(id_col) if isinstance(id_col, str) else id_col
    return (F.lit(rank).cast("long") * F.lit(RANK_SCALE) + c).cast("long")


def procurement_case_linking(s: Sources) -> DataFrame:
    """One row per document with its case (smallest node id of its component) and size."""
    req = s.clean("requisitions").select("requisition_id")
    po = s.clean("purchase_orders").select("po_id", "requisition_id")
    pol = s.clean("purchase_order_lines").select("po_line_id", F.col("po_id").alias("line_po_id"))
    gr = s.clean("goods_receipts").select("gr_id", "po_id")
    grl = s.clean("goods_receipt_lines").select("gr_id", "po_line_id")
    inv = s.clean("invoices").select("invoice_id", "po_id")
    il = s.clean("invoice_lines").select("invoice_id", "po_line_id")

    po_ids = po.select(F.col("po_id").alias("target_po"))
    nodes = (req.select(F.lit("requisition").alias("doc_type"), F.col("requisition_id").alias("doc_id"),
                        _node(1, "requisition_id").alias("node"))
             .unionByName(po.select(F.lit("purchase_order").alias("doc_type"),
                                    F.col("po_id").alias("doc_id"), _node(2, "po_id").alias("node")))
             .unionByName(gr.select(F.lit("goods_receipt").alias("doc_type"),
                                    F.col("gr_id").alias("doc_id"), _node(3, "gr_id").alias("node")))
             .unionByName(inv.select(F.lit("invoice").alias("doc_type"),
                                     F.col("invoice_id").alias("doc_id"),
                                     _node(4, "invoice_id").alias("node"))))

    def to_po(df: DataFrame, rank: int, id_col: str, po_col: str) -> DataFrame:
        # Keep only references to orders that exist.
        return (df.join(po_ids, df[po_col] == po_ids["target_po"])
                .select(_node(rank, id_col).alias("src"), _node(2, "target_po").alias("dst")))

    po_req = (po.join(req, "requisition_id")
              .select(_node(2, "po_id").alias("src"), _node(1, "requisition_id").alias("dst")))
    gr_po = to_po(gr, 3, "gr_id", "po_id")
    gr_line_po = to_po(grl.join(pol, "po_line_id").select("gr_id", "line_po_id"), 3, "gr_id",
                       "line_po_id")
    inv_po = to_po(inv, 4, "invoice_id", "po_id")
    inv_line_po = to_po(il.join(pol, "po_line_id").select("invoice_id", "line_po_id"), 4,
                        "invoice_id", "line_po_id")
    # Documents whose own row is missing never become nodes, so their edges drop too.
    gr_nodes = gr.select(_node(3, "gr_id").alias("src"))
    inv_nodes = inv.select(_node(4, "invoice_id").alias("src"))
    edges = (po_req.unionByName(gr_po)
             .unionByName(gr_line_po.join(gr_nodes, "src", "left_semi"))
             .unionByName(inv_po)
             .unionByName(inv_line_po.join(inv_nodes, "src", "left_semi")))

    comp = connected_components(edges)
    linked = nodes.join(comp, "node", "left").withColumn(
        "case_id", F.coalesce(F.col("component"), F.col("node")))
    size = linked.groupBy("case_id").agg(F.count(F.lit(1)).alias("case_size"))
    return linked.join(size, "case_id").select("doc_type", "doc_id", "case_id",
                                               F.col("case_size").cast("long"))
