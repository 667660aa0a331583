"""Run independent Spark jobs concurrently."""

from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor
from contextvars import copy_context
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

_Result = TypeVar("_Result")
_MAX_JOBS = 8


def run_concurrently(
    spark: SparkSession, jobs: Iterable[Callable[[], _Result]]
) -> list[_Result]:
    """Run `jobs` in a thread pool and return their results in order, or raise the first failure.

    Reports end in stages of one or two tasks, so running them serially leaves the cluster idle.
    Jobs inherit the caller's job group, scheduler pool and scratch scope.
    """
    with ThreadPoolExecutor(_MAX_JOBS) as pool:
        targets = (inheritable_thread_target(spark)(job) for job in jobs)
        futures = [pool.submit(copy_context().run, target) for target in targets]
    return [future.result() for future in futures]
