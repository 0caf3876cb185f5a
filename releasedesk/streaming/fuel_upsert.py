"""Streaming upsert of fuel bulletins into the fuel history table."""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, datediff, to_date

from releasedesk.functions.dates import is_business_day
from releasedesk.operators.latest import FETCH_ORDER, get_latest_fetches
from releasedesk.plans.fuel_history import CORRECTION_WINDOW_DAYS
from releasedesk.sources.fuel import (
    BULLETIN_KEY,
    FIGURE_COLUMNS,
    clean_history,
    read_bulletins,
)
from releasedesk.sources.landing import SCHEMAS
from releasedesk.storage.scratch import materialize_as_parquet
from releasedesk.storage.versioned import KeyedTable
from releasedesk.streaming.job import StreamJob


class FuelUpsert(StreamJob):
    """Upsert fuel bulletins. Rows store their fetch metadata, so a late-arriving older fetch cannot overwrite them."""

    source = "fuel_pages"

    @cached_property
    def history(self) -> KeyedTable:
        return KeyedTable(
            self.folder / "history",
            f"{SCHEMAS['fuel_gap']}, fetched_at TIMESTAMP_NTZ, page_id BIGINT, action STRING",
            part_by="trunc(gap_date, 'month')",
            keys=BULLETIN_KEY,
            order=FETCH_ORDER,
        )

    def prepare(self) -> None:
        if not self.history.exists():
            initial_df = clean_history(self.landing["fuel_gap"])
            self.history.create(
                initial_df.selectExpr(
                    "*", "NULL::TIMESTAMP_NTZ AS fetched_at", "NULL::BIGINT AS page_id"
                )
            )

    def select(self, source_df: DataFrame) -> DataFrame:
        in_correction_window = datediff(to_date("fetched_at"), "gap_date").between(
            0, CORRECTION_WINDOW_DAYS
        )
        bulletins = read_bulletins(
            source_df.filter(in_correction_window & is_business_day(col("gap_date")))
        )
        return bulletins.filter("outcome != 'rejected'").drop("outcome")

    def absorb(self, batch: DataFrame) -> None:
        self.history.merge(
            materialize_as_parquet(get_latest_fetches(batch, BULLETIN_KEY))
        )
        self.history.expire()

    def result(self) -> DataFrame:
        return self.history.read().select(*BULLETIN_KEY, *FIGURE_COLUMNS, "page_id")
