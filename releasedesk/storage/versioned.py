"""Versioned tables that support partial overwrites while earlier snapshots remain readable.

Each write goes to a new ``version=N`` folder and becomes visible only once its commit file exists. The commit
file maps each partition to the version that stores it, so unchanged partitions are not copied.
Concurrent writers are not supported. Writes delete nothing, since a reader may still be using an earlier
version. Long-running writers should call ``expire``; ``superseded`` lists obsolete versions left by other runs.
"""

from __future__ import annotations

import json
from collections.abc import Callable, Collection, Mapping, Sequence
from dataclasses import dataclass, field
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr, lit, max_by, struct, when

from releasedesk.jobs import run_concurrently
from releasedesk.operators.merge import upsert
from releasedesk.operators.union import union_all
from releasedesk.operators.wanted import prefilter
from releasedesk.storage.files import (
    create_csv_reader,
    create_csv_writer,
    no_rows,
    create_parquet_writer,
    read_parquet,
)
from releasedesk.storage.folder import Folder

_COMMIT_FILE = "_commit.json"
# A snapshot is retained for this many later commits, so readers can finish before ``expire`` deletes its files.
RETAINED_COMMITS = 4
# Compacting fewer layers than this is not worth the cost of a Spark job.
_MIN_MERGED_LAYERS = 4


@dataclass(frozen=True)
class _VersionedTable:
    folder: Folder
    schema: str
    # Maps each unexpired version committed by this instance to the versions its snapshot references.
    _own_commits: dict[int, set[int]] = field(
        default_factory=dict, init=False, compare=False, repr=False
    )

    def exists(self) -> bool:
        return self.current_version() is not None

    def current_version(self) -> int | None:
        committed = (
            n
            for n in reversed(self._versions())
            if (self._version_folder(n) / _COMMIT_FILE).exists()
        )
        return next(committed, None)

    def superseded(self) -> list[str]:
        """Return the paths of earlier versions that the current snapshot no longer references."""
        current = self.current_version() or 0
        referenced = set(self._holders().values())
        return [
            self._version_folder(n).path
            for n in self._versions()
            if n < current and n not in referenced
        ]

    def expire(self) -> None:
        """Delete versions written by this instance that none of its retained snapshots reference."""
        retained_versions = set().union(
            *list(self._own_commits.values())[-RETAINED_COMMITS - 1 :]
        )
        for version in self._own_commits.keys() - retained_versions:
            self._version_folder(version).remove()
            del self._own_commits[version]

    def _holders(self) -> dict[str, int]:
        version = self.current_version()
        return (
            {}
            if version is None
            else json.loads(self._version_folder(version).read_text(_COMMIT_FILE))
        )

    def _versions(self) -> list[int]:
        return sorted(map(int, self.folder.partition_values("version")))

    def _next_version(self) -> int:
        return max(self._versions(), default=0) + 1

    def _version_folder(self, version: int) -> Folder:
        return self.folder / f"version={version}"

    def _commit(self, version: int, partition_versions: dict[str, int]) -> None:
        self._version_folder(version).write_text(
            _COMMIT_FILE, json.dumps(partition_versions, sort_keys=True)
        )
        self._own_commits[version] = {version, *partition_versions.values()}

    def _columns(self) -> list[str]:
        return no_rows(self.folder.spark, self.schema).columns


class CsvSnapshot(_VersionedTable):
    """A CSV export that is fully replaced on each write."""

    def replace(self, df: DataFrame) -> None:
        version = self._next_version()
        create_csv_writer(df).save(self._version_folder(version).path)
        self._commit(version, {})

    def read(self) -> DataFrame:
        version = self.current_version()
        if version is None:
            return no_rows(self.folder.spark, self.schema)
        return create_csv_reader(self.folder.spark, self.schema).load(
            self._version_folder(version).path
        )


@dataclass(frozen=True)
class PartitionedTable(_VersionedTable):
    """A Parquet table whose partitions can be read and replaced independently.

    ``part_by`` is a low-cardinality SQL expression, such as a month or a publisher. Its values must be
    non-null and safe to use in a path without escaping.
    """

    part_by: str

    def parts_of(self, df: DataFrame) -> list[str]:
        """Return the distinct partition values in ``df``."""
        return [part for (part,) in df.select(self._part()).distinct().collect()]

    def read(self, parts: Collection[str] | None = None) -> DataFrame:
        paths = [
            (self._version_folder(version) / f"part={part}").path
            for part, version in self._holders().items()
            if parts is None or part in parts
        ]
        return read_parquet(self.folder.spark, self.schema, paths)

    def replace(self, df: DataFrame, parts: Collection[str] | None = None) -> None:
        """Replace the given partitions (all by default) with ``df``, keeping only the table's columns."""
        if parts is not None and not parts:
            return
        unchanged_parts = (
            {}
            if parts is None
            else {
                part: part_version
                for part, part_version in self._holders().items()
                if part not in parts
            }
        )
        version = self._next_version()
        target = self._version_folder(version)
        output_df = df.select(*self._columns(), self._part().alias("part"))
        create_parquet_writer(output_df).partitionBy("part").save(target.path)
        written_parts = target.partition_values("part")
        if unexpected_parts := unchanged_parts.keys() & written_parts:
            raise ValueError(
                f"rows belong to parts that were not to be replaced: {sorted(unexpected_parts)}"
            )
        self._commit(version, unchanged_parts | dict.fromkeys(written_parts, version))

    def replace_each(
        self,
        builders: Mapping[str, Callable[[], DataFrame]],
        validate: Callable[[DataFrame], bool] | None = None,
    ) -> None:
        """Replace each partition in ``builders`` with its builder's output, in a single commit.

        Each partition is written by a separate job, which avoids sorting rows by partition. ``validate`` is called
        on the written rows before the commit; if it returns false, they are discarded.
        """
        version = self._next_version()
        paths = {
            part: (self._version_folder(version) / f"part={part}").path
            for part in builders
        }

        def write_partition(part: str) -> None:
            create_parquet_writer(builders[part]().select(*self._columns())).save(
                paths[part]
            )

        run_concurrently(
            self.folder.spark, [partial(write_partition, part) for part in builders]
        )
        if validate is None or validate(
            read_parquet(self.folder.spark, self.schema, list(paths.values()))
        ):
            self._commit(version, self._holders() | dict.fromkeys(builders, version))
        else:
            self._version_folder(version).remove()

    def _part(self) -> Column:
        return expr(f"string({self.part_by})")


@dataclass(frozen=True)
class KeyedTable(PartitionedTable):
    """A table with one row per key that supports batch upserts. Its schema must end with ``action STRING``.

    ``part_by`` must be derived from the keys. If ``order`` columns are set, an older row never replaces a newer one.
    """

    keys: Sequence[str]
    order: Sequence[str] = ()

    def create(self, df: DataFrame) -> None:
        """Initialize the table from ``df``."""
        self.replace(df.withColumn("action", lit("kept")))

    def merge(self, batch: DataFrame, parts: Collection[str] | None = None) -> None:
        """Upsert the batch, rewriting only the affected partitions. Pass ``parts``, if known, to avoid a scan."""
        parts = self.parts_of(batch) if parts is None else parts
        self.replace(upsert(self.read(parts), batch, self.keys, self.order), parts)

    def read_with_actions(self) -> DataFrame:
        """Read all rows, with the action that the latest merge applied to each."""
        latest_version = self.current_version()
        merged_parts = [
            part
            for part, version in self._holders().items()
            if version == latest_version
        ]
        return self.read().withColumn(
            "action",
            when(self._part().isin(merged_parts), col("action")).otherwise("kept"),
        )


@dataclass(frozen=True)
class LayeredTable(_VersionedTable):
    """A merge-on-read table with one row per key, for batches whose keys span the whole table.

    Each batch is written as a new layer, and the latest layer takes precedence for each key. Layers are compacted
    once they approach the size of the layer below, so layer count and write amplification grow logarithmically.
    """

    keys: Sequence[str]

    def read(self, keys_df: DataFrame | None = None) -> DataFrame:
        """Read all rows, or prefilter by ``keys_df``, which may leave false positives for a later join to drop."""
        return self._newest(self._layers(), keys_df)

    def put(self, df: DataFrame) -> None:
        """Upsert ``df``, which must have unique keys."""
        self._add_layer(df, self._layers())
        layers = self._layers()
        sizes = [self._version_folder(layer).size() for layer in layers]
        compaction_start = len(layers) - 1
        while (
            compaction_start > 0
            and 2 * sum(sizes[compaction_start:]) >= sizes[compaction_start - 1]
        ):
            compaction_start -= 1
        if len(layers) - compaction_start >= _MIN_MERGED_LAYERS:
            self._add_layer(
                self._newest(layers[compaction_start:]), layers[:compaction_start]
            )

    def _layers(self) -> list[int]:
        return sorted(self._holders().values())

    def _add_layer(self, df: DataFrame, base_layers: list[int]) -> None:
        version = self._next_version()
        create_parquet_writer(df.select(*self._columns())).save(
            self._version_folder(version).path
        )
        self._commit(version, {str(layer): layer for layer in [*base_layers, version]})

    def _newest(self, layers: list[int], keys_df: DataFrame | None = None) -> DataFrame:
        def read_layers(*versions: int) -> DataFrame:
            df = read_parquet(
                self.folder.spark,
                self.schema,
                [self._version_folder(n).path for n in versions],
            )
            return df if keys_df is None else prefilter(df, keys_df, self.keys)

        if len(layers) <= 1:
            return read_layers(*layers)
        unioned_df = union_all(
            read_layers(layer).selectExpr("*", f"{layer} AS layer") for layer in layers
        )
        latest_row = max_by(struct(*self._columns()), "layer").alias("row")
        return unioned_df.groupBy(*self.keys).agg(latest_row).select("row.*")
