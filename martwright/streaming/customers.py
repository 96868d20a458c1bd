"""Maintain the SCD Type 2 customer history as full extracts arrive."""

from __future__ import annotations

from pyspark.sql import DataFrame

from martwright.models.staging import clean_feed
from martwright.operators.history import update_history
from martwright.sources.feeds import CUSTOMERS
from martwright.sources.table import Table
from martwright.streaming.job import StreamingJob


class CustomerHistory(StreamingJob):
    """Apply each extract, including deletes. Extracts in the same micro-batch are treated as separate snapshots."""

    name = "customer_history"
    feeds = (CUSTOMERS,)
    needs_whole_arrivals = True

    @property
    def output(self) -> Table:
        return self.warehouse.customers_snapshot

    def source(self) -> DataFrame:
        return clean_feed(self.arrivals(CUSTOMERS), CUSTOMERS)

    def apply(self, batch_df: DataFrame, epoch: int) -> None:
        update_history(self.output, batch_df, CUSTOMERS.key)
