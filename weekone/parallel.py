"""Run independent Spark jobs concurrently so that executors do not idle between steps."""

from collections.abc import Callable, Iterable, Iterator
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import contextmanager

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

CONCURRENT_JOBS = 4


@contextmanager
def side_by_side(spark: SparkSession) -> Iterator[Callable[..., Future]]:
    """Yield a thread pool submit function. On exit, wait for all calls and raise any failure."""
    futures: list[Future] = []

    def submit(func: Callable, *args) -> Future:
        futures.append(pool.submit(inheritable_thread_target(spark)(func), *args))
        return futures[-1]

    with ThreadPoolExecutor(CONCURRENT_JOBS) as pool:
        yield submit
    for future in futures:
        future.result()


def fit_in_parallel(spark: SparkSession, fit: Callable, settings: Iterable) -> list:
    """Call ``fit`` for each setting with bounded concurrency and return the results in order."""
    with side_by_side(spark) as submit:
        futures = [submit(fit, setting) for setting in settings]
    return [future.result() for future in futures]
