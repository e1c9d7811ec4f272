"""Incrementally update orders, shipments, sellers and the daily summary from each upload."""

import logging
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from marketmill.jobs import merge, summary
from marketmill.jobs.parallel import run_in_parallel
from marketmill.plans.cleaning import SELLERS, SHIPMENTS, TRANSACTIONS
from marketmill.sources.updatable import SnapshotTable

log = logging.getLogger(__name__)


class IncrementalTables:
    """The tables under ``root`` that each upload is merged into, unlike batch tables, which are overwritten."""

    def __init__(self, spark: SparkSession, root: str):
        self._spark = spark
        self.orders = merge.date_partitioned_table(
            spark, TRANSACTIONS, f"{root}/transactions"
        )
        self.parcels = merge.date_partitioned_table(
            spark, SHIPMENTS, f"{root}/shipments"
        )
        self.sellers = SnapshotTable(spark, f"{root}/sellers", SELLERS.schema)
        self.daily_summary = summary.partitioned_summary_table(
            spark, f"{root}/daily_summary"
        )

    def apply(
        self, orders: DataFrame, shipments: DataFrame, sellers: DataFrame
    ) -> None:
        """Merge a cleaned upload. After a failure, retry the same upload before applying any other.

        The summary is refreshed first, while the existing rows still show the previous dates of updated orders.
        """
        self.orders.recover()
        self.parcels.recover()
        existing_dfs = self.orders.read(), self.parcels.read()
        affected_dates = summary.refresh_affected_dates(
            self.daily_summary, *existing_dfs, orders, shipments
        )
        upsert_tasks = [
            partial(merge.upsert, self.orders, orders, TRANSACTIONS.key),
            partial(merge.upsert, self.parcels, shipments, SHIPMENTS.key),
            partial(merge.upsert_snapshot, self.sellers, sellers, SELLERS.key),
        ]
        run_in_parallel(self._spark, upsert_tasks)
        log.info(
            "merged the upload and refreshed %d dates of the summary",
            len(affected_dates),
        )
