"""Base class for streaming jobs."""

from __future__ import annotations

import math
import re
from abc import ABC, abstractmethod
from typing import ClassVar

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from releasedesk.sources.landing import SCHEMAS, Landing
from releasedesk.storage.files import create_parquet_writer, read_parquet
from releasedesk.storage.folder import Folder
from releasedesk.storage.ledger import FileManifest, get_file_signatures
from releasedesk.storage.scratch import scratch_scope

FILES_PER_BATCH = 10_000
# By default, Spark silently skips files more than a week older than the newest file, such as late uploads.
_UNLIMITED_FILE_AGE = "36500d"


class StreamJob(ABC):
    """Merges each micro-batch into tables in ``folder``, reading static tables from ``landing``.

    A source may revise any date at any time, so a watermark could never finalize a key. State is
    therefore kept in the tables instead of Spark's state store, and every merge is idempotent and
    independent of batch order. Combined with the checkpointed offsets, this gives exactly-once
    results across restarts.
    """

    source: ClassVar[str]

    def __init__(self, landing: Landing, folder: Folder) -> None:
        self.landing = landing
        self.folder = folder

    def prepare(self) -> None:
        """Run setup before the first batch.

        Data materialized here lives as long as the job; data materialized in a batch is released when it ends.
        """

    def select(self, source_df: DataFrame) -> DataFrame:
        """Apply row-level transformations in the streaming query, where they can be pushed down to the file scan."""
        return source_df

    @abstractmethod
    def absorb(self, batch_df: DataFrame) -> None:
        """Merge one micro-batch of ``select`` output into the stored tables."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the result of all batches processed so far."""

    def start(
        self,
        input_path: str,
        interval: str | None = None,
        files_per_batch: int = FILES_PER_BATCH,
    ) -> StreamingQuery:
        """Start a streaming query on the Parquet table at ``input_path``.

        The query triggers every ``interval`` if given; otherwise it processes the available files and stops.
        Spark tracks files by path only, so input files must be immutable.
        """
        return self._stream(input_path, self.folder, interval, files_per_batch)

    def catch_up(self, batches: int = 3) -> DataFrame:
        """Stream the landing table in place, in roughly ``batches`` batches of whole files, and return the result.

        An interruption loses only the in-flight batch: the next call resumes from the checkpoint. Files
        overwritten since the last call are reprocessed.
        """
        source_dir = self.landing.folder(self.source)
        manifest = FileManifest(self.folder / "ledger")
        recorded_signatures = manifest.read()
        current_signatures = get_file_signatures(source_dir)
        changed_files = dict(current_signatures.items() - recorded_signatures.items())
        if overwritten_paths := sorted(
            changed_files.keys() & recorded_signatures.keys()
        ):
            self.backfill(*overwritten_paths)
        manifest.record(changed_files)
        # Spark can stream a single-file table only if its path is a glob pattern.
        return self._drain(
            re.sub(r"(\w)$", r"[\1]", source_dir.path),
            self.folder,
            len(changed_files) / batches,
        )

    def replay(self, batches: int = 3) -> DataFrame:
        """Like ``catch_up``, but stage a copy so the table can be split into more batches than it has files.

        Only new or modified files are copied, sorted by fetch time and split into smaller files. After an
        interruption some may be copied twice, which is safe because merges are idempotent.
        """
        staging_dir = self.folder / "replay"
        input_dir = staging_dir / "inbox"
        manifest = FileManifest(staging_dir / "ledger")
        changed_files = dict(
            get_file_signatures(self.landing.folder(self.source)).items()
            - manifest.read().items()
        )
        input_dir.create()
        initial_file_count = len(self._rows(input_dir.path).inputFiles())
        changed_df = self._rows(*changed_files)
        if row_count := changed_df.count():
            writer = create_parquet_writer(
                changed_df.sortWithinPartitions("fetched_at")
            )
            writer.save(
                input_dir.path,
                mode="append",
                maxRecordsPerFile=math.ceil(row_count / batches),
            )
        manifest.record(changed_files)
        return self._drain(
            input_dir.path,
            staging_dir,
            (len(self._rows(input_dir.path).inputFiles()) - initial_file_count)
            / batches,
        )

    def backfill(self, *paths: str) -> None:
        """Reprocess the given files or directories as one batch. No stream of this job may be running.

        A job filters out rows that its catalog or calendar does not reference. After adding an entry to either,
        backfill the input directory with a new job instance to load that entry's history.
        """
        self.prepare()
        self._fold(self.select(self._rows(*paths)))

    def _fold(self, batch_df: DataFrame) -> None:
        with scratch_scope(self.folder.spark):
            self.absorb(batch_df)

    def _rows(self, *paths: str) -> DataFrame:
        return read_parquet(self.folder.spark, SCHEMAS[self.source], paths)

    def _drain(
        self, input_path: str, checkpoint_root: Folder, files_per_batch: float
    ) -> DataFrame:
        self._stream(
            input_path,
            checkpoint_root,
            None,
            min(max(round(files_per_batch), 1), FILES_PER_BATCH),
        ).awaitTermination()
        return self.result()

    def _stream(
        self,
        input_path: str,
        checkpoint_root: Folder,
        interval: str | None,
        files_per_batch: int,
    ) -> StreamingQuery:
        self.prepare()
        reader = self.folder.spark.readStream.schema(SCHEMAS[self.source]).options(
            maxFilesPerTrigger=files_per_batch, maxFileAge=_UNLIMITED_FILE_AGE
        )
        trigger = {"processingTime": interval} if interval else {"availableNow": True}
        return (
            self.select(reader.parquet(input_path))
            .writeStream.foreachBatch(lambda batch_df, _: self._fold(batch_df))
            .option("checkpointLocation", (checkpoint_root / "checkpoint").path)
            .trigger(**trigger)
            .start()
        )
