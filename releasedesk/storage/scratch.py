"""Working space in the shared folder that the cluster names in ``spark.checkpoint.dir``.

Each Spark application makes one folder of its own there, which goes when the application ends. Nothing
outside of that folder is ever removed.
"""

from __future__ import annotations

import tempfile
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from releasedesk.storage.files import create_parquet_writer
from releasedesk.storage.folder import Folder

_RUN_FOLDER = f"releasedesk-{uuid4().hex}"
_scope: ContextVar[Folder | None] = ContextVar("scratch_scope", default=None)


def materialize_as_parquet(rows: DataFrame) -> DataFrame:
    """Materialize the rows as Parquet on shared storage, so they are computed once and survive executor loss.

    Unlike a checkpoint, this gives Spark accurate size statistics for planning broadcast joins.
    The table is kept until the enclosing ``scratch_scope`` exits or, if there is none, until the application ends.
    """
    return _stored(rows, _get_scope_folder(rows.sparkSession))


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Delete the block's materialized tables on exit. Yield a function to materialize a result in the outer scope."""
    outer_folder = _get_scope_folder(spark)
    scope_folder = outer_folder / f"scope-{uuid4().hex}"
    token = _scope.set(scope_folder)
    try:
        yield lambda result: _stored(result, outer_folder)
    finally:
        _scope.reset(token)
        scope_folder.remove()


def resolve_output_folder(spark: SparkSession, path: str | None) -> Folder:
    """Return the folder at ``path`` if given, otherwise a temporary folder that is deleted on application exit."""
    return (
        Folder(spark, path)
        if path
        else _get_run_folder(spark) / f"output-{uuid4().hex}"
    )


def _stored(rows: DataFrame, folder: Folder) -> DataFrame:
    path = (folder / f"table-{uuid4().hex}").path
    create_parquet_writer(rows).save(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def _get_scope_folder(spark: SparkSession) -> Folder:
    return _scope.get() or _get_run_folder(spark)


def _get_run_folder(spark: SparkSession) -> Folder:
    spark_context = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or spark_context.getCheckpointDir()
    )
    if not checkpoint_dir:
        if spark_context.master.partition("[")[0] != "local":
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that every executor can reach"
            )
        spark_context.setCheckpointDir(tempfile.mkdtemp(prefix="releasedesk-"))
        checkpoint_dir = spark_context.getCheckpointDir()
    folder = Folder(spark, checkpoint_dir) / _RUN_FOLDER
    folder.create_until_exit()
    return folder
