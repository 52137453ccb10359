"""Run independent Spark jobs concurrently, so straggler tasks overlap with other jobs' work."""

from __future__ import annotations

from collections.abc import Callable, Collection, Iterator
from concurrent.futures import ThreadPoolExecutor
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

Item = TypeVar("Item")
Result = TypeVar("Result")


def iter_job_results(
    spark: SparkSession, job: Callable[[Item], Result], items: Collection[Item]
) -> Iterator[Result]:
    """Run ``job`` on all items concurrently in the caller's job group, yielding results in order.

    A failed job's error is raised in place of its result, after the other jobs have finished.
    """
    with ThreadPoolExecutor(max_workers=max(len(items), 1)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(job), item) for item in items
        ]
        for future in futures:
            yield future.result()


def map_jobs(
    spark: SparkSession, job: Callable[[Item], Result], items: Collection[Item]
) -> list[Result]:
    """Return the results of :func:`iter_job_results` as a list."""
    return list(iter_job_results(spark, job, items))
