"""Incrementally updated tables of current points and their version history, to avoid re-reading earlier fetches."""

from __future__ import annotations

from collections.abc import Collection
from datetime import datetime

from pyspark.sql import DataFrame

from releasedesk.operators.latest import POINT_KEY, get_current_points
from releasedesk.operators.revisions import build_point_versions
from releasedesk.sources.landing import SCHEMAS
from releasedesk.storage.folder import Folder
from releasedesk.storage.scratch import materialize_as_parquet, scratch_scope
from releasedesk.storage.versioned import KeyedTable, PartitionedTable


def current_points_table(folder: Folder) -> KeyedTable:
    """Return the current points table, partitioned by year so that recent points do not rewrite earlier years."""
    schema = f"{SCHEMAS['series_points']}, action STRING"
    return KeyedTable(
        folder, schema, part_by="year(obs_date)", keys=POINT_KEY, order=["fetched_at"]
    )


def merge_fetches(table: KeyedTable, points: DataFrame) -> None:
    """Upsert fetched rows into the table. A replayed or older batch leaves existing values unchanged."""
    table.merge(get_current_points(points), table.parts_of(points))


class VintageHistory:
    """SCD Type 2 history that stores every version of each point with its validity interval."""

    def __init__(self, folder: Folder) -> None:
        timestamp_fields = "valid_from TIMESTAMP_NTZ, valid_to TIMESTAMP_NTZ, confirmed_at TIMESTAMP_NTZ"
        schema = f"series_code STRING, obs_date DATE, version_no INT, obs_value DOUBLE, {timestamp_fields}"
        self._table = PartitionedTable(folder, schema, part_by="year(obs_date)")

    def exists(self) -> bool:
        return self._table.exists()

    def take_in(self, points: DataFrame) -> None:
        """Close superseded versions and insert new ones, rewriting only the affected year partitions.

        Each version retains its first and last fetch timestamps, so replaying a batch is idempotent and a
        late-arriving fetch is inserted into the history instead of becoming current. If it falls within a version
        with a different value, it is valid until that version's last fetch, as intermediate fetches are not stored.
        """
        with scratch_scope(points.sparkSession):
            if self.exists():
                # The batch may be a small subset of a large table, so materialize it to scan the source only once.
                batch = materialize_as_parquet(points)
                self._rewrite(batch, self._table.parts_of(batch))
            elif not points.isEmpty():
                self._rewrite(points)

    def read(self) -> DataFrame:
        return self._table.read().drop("confirmed_at")

    def as_of(self, timestamp: datetime) -> DataFrame:
        """Return the version of each point that was valid at the given timestamp."""
        timestamp_literal = f"TIMESTAMP_NTZ '{timestamp}'"
        return self.read().filter(
            f"valid_from <= {timestamp_literal} AND (valid_to IS NULL OR valid_to > {timestamp_literal})"
        )

    def _rewrite(
        self, points: DataFrame, partitions: Collection[str] | None = None
    ) -> None:
        """Rebuild the given year partitions, or the whole table, from the stored versions and the new points."""
        stored_points = self._table.read(partitions).selectExpr(
            *POINT_KEY,
            "obs_value",
            "explode(array_distinct(array(valid_from, confirmed_at))) AS fetched_at",
        )
        self._table.replace(
            build_point_versions(stored_points.unionByName(points)), partitions
        )
