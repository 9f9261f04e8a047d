"""Build and validate silver and gold for a run date as soon as both of its bronze tables have landed.

Each completed bronze write publishes a small notification. Streaming these instead of the data files
skips partially written partitions, detects empty ones, and keeps discovery cheap.
"""

from __future__ import annotations

from collections.abc import Collection, Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter

from orecart.plans.backfill import build_dates, get_build_failures, find_missing_inputs
from orecart.plans.layers import is_ready
from orecart.plans.totals import totals_by_date
from orecart.quality.verdicts import GateResults
from orecart.schemas import SNAPSHOT_DATE
from orecart.session import create_local_df
from orecart.sources.lake import BRONZE, GOLD, Lake, run_dates
from orecart.streaming.job import StreamJob
from orecart.tables import SHOP_TABLES, TableSpec


class ArrivalWatcher(StreamJob):
    """Builds each run date once all its inputs have arrived, and rebuilds it when an input is rewritten.

    A failed date is recorded with its error and does not block other dates. It is retried each time the
    watcher starts, and whenever one of its inputs is rewritten.
    """

    layer, name = GOLD, "arrivals"

    def __init__(self, lake: Lake, tables: Sequence[TableSpec] = SHOP_TABLES):
        super().__init__(lake, {"notices": lake.control_path(BRONZE, "arrivals")})
        self.tables = tables

    def writers(self) -> dict[str, DataStreamWriter]:
        self._build(self.failures())
        self.lake.files(BRONZE).make_folder(self.inboxes["notices"])
        arrivals_df = self.spark.readStream.schema(
            f"table_name string, {SNAPSHOT_DATE} date"
        ).json(self.inboxes["notices"])
        return {
            "dates": arrivals_df.writeStream.foreachBatch(
                lambda batch_df, _: self._build(run_dates(batch_df))
            )
        }

    def failures(self) -> dict[date, str]:
        """Return the failure reason for each date that could not be built."""
        return get_build_failures(self.lake).all()

    def read(self) -> DataFrame:
        """Return the ``state`` of every bronze date, with gold row counts and revenue for built dates."""
        lake = self.lake
        states = {
            day: (
                f"waiting_{missing_inputs[0]}"
                if missing_inputs
                else "built" if is_ready(lake, GOLD, day) else "ready"
            )
            for day, missing_inputs in find_missing_inputs(lake).items()
        }
        for state, days in (
            ("refused", GateResults(lake).refused()),
            ("failed", self.failures()),
        ):
            states.update(dict.fromkeys(days, state))
        built_dates = [day for day, state in states.items() if state == "built"]
        gold_totals_df = totals_by_date(
            lake, built_dates, {"dim_rows": "dim_users", "fact_rows": "fct_daily_sales"}
        )
        states_df = create_local_df(
            self.spark, states.items(), f"{SNAPSHOT_DATE} date, state string"
        )
        return states_df.join(gold_totals_df, SNAPSHOT_DATE, "left")

    def _build(self, days: Collection[date]) -> None:
        if days:
            missing_inputs = find_missing_inputs(self.lake, min(days), max(days))
            build_dates(
                self.lake,
                {day: names for day, names in missing_inputs.items() if day in days},
                tables=self.tables,
            )
