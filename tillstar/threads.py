"""Submit independent Spark jobs concurrently, so straggler tasks do not leave the cluster idle."""

from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor
from contextvars import copy_context

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

MAX_PARALLEL_JOBS = 8


def map_parallel(job: Callable, items: Iterable) -> list:
    """Run `job` on each item in parallel. All calls finish before the first error is raised."""
    job = inheritable_thread_target(SparkSession.active())(job)
    with ThreadPoolExecutor(MAX_PARALLEL_JOBS) as pool:
        futures = [pool.submit(copy_context().run, job, item) for item in items]
    return [future.result() for future in futures]


def run_parallel(*jobs: Callable[[], object]) -> list:
    """Run the given jobs in parallel and return their results in order."""
    return map_parallel(lambda job: job(), jobs)
