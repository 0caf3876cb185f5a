"""Run independent Spark jobs concurrently so that short stages do not leave executors idle."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from concurrent.futures import Future, ThreadPoolExecutor
from contextvars import copy_context
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

Result = TypeVar("Result")


class JobPool(ThreadPoolExecutor):
    """A thread pool whose jobs inherit the caller's job group, tags, scheduler pool and scratch scope."""

    def __init__(self, spark: SparkSession, threads: int) -> None:
        super().__init__(threads)
        self._spark = spark

    def submit(self, job: Callable, /, *args: object, **kwargs: object) -> Future:
        return super().submit(
            copy_context().run,
            inheritable_thread_target(self._spark)(job),
            *args,
            **kwargs,
        )


def run_concurrently(
    spark: SparkSession, jobs: Sequence[Callable[[], Result]]
) -> list[Result]:
    """Run jobs concurrently and return results in input order. All jobs finish before the first failure is raised."""
    with JobPool(spark, threads=max(len(jobs), 1)) as pool:
        futures = [pool.submit(job) for job in jobs]
    return [future.result() for future in futures]
