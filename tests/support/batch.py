"""Run small queries concurrently, since a single one leaves most cores idle."""

from collections.abc import Callable, Iterator
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import contextmanager

import pytest


@contextmanager
def started_together(
    request: pytest.FixtureRequest, run: Callable
) -> Iterator[dict[str, Future]]:
    """Submit ``run`` with the parameters of each selected test in the module.

    Yields the futures keyed by test name.
    """
    pool = ThreadPoolExecutor(5)
    tests = [item for item in request.session.items if item.path == request.path]
    try:
        yield {test.name: pool.submit(run, **test.callspec.params) for test in tests}
    finally:
        pool.shutdown(cancel_futures=True)
