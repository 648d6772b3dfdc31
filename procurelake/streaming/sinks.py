"""An idempotent upsert sink for Structured Streaming on plain Parquet.

Each micro-batch writes its rows to its own folder ``batch_id=<n>`` under
the sink, replacing whatever an earlier attempt of the same batch left, so a
batch replayed after a failure never doubles rows.  Readers see the newest
row per key, by an ordering the sink defines (the batch id by default, or
a business column such as an update time).
"""

from __future__ import annotations

import os
from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F


@dataclass
class UpsertLog:
    path: str
    keys: list[str]
    # Newest first; defaults to the batch that wrote the row.
    order_by: list[Column] | None = None

    def write_batch(self, batch: DataFrame, batch_id: int) -> None:
        """foreachBatch target: store this batch's rows under their batch id."""
        (batch.write.mode("overwrite")
         .parquet(os.path.join(self.path, "log", f"batch_id={batch_id}")))

    def _log(self, spark: SparkSession) -> DataFrame | None:
        try:
            return spark.read.parquet(os.path.join(self.path, "log"))
        except AnalysisException:
            return None

    def read(self, spark: SparkSession, empty_schema: str | None = None) -> DataFrame:
        """The current table: one row per key, the newest by the sink's order."""
        log = self._log(spark)
        if log is None:
            if empty_schema is None:
                raise ValueError(f"nothing has been written to {self.path}")
            return spark.createDataFrame([], empty_schema)
        order = list(self.order_by or []) + [F.col("batch_id").desc()]
        w = Window.partitionBy(*self.keys).orderBy(*order)
        return (log.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") == 1)
                .drop("_rn", "batch_id"))
