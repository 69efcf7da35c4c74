"""Run parametrized test cases concurrently, since a single small query leaves most cores idle."""

from collections.abc import Callable, Iterator
from concurrent.futures import Future, ThreadPoolExecutor

import pytest

THREADS = 6


def run_concurrently(
    request: pytest.FixtureRequest, check: Callable[..., None]
) -> Iterator[dict[tuple, Future]]:
    """Submit ``check`` to a thread pool with the parameters of each selected test that uses the calling fixture.

    Intended as a fixture body. Yields the futures keyed by parameter values.
    """
    cases = [
        item.callspec.params
        for item in request.session.items
        if request.fixturename in item.fixturenames
    ]
    with ThreadPoolExecutor(THREADS) as pool:
        yield {tuple(case.values()): pool.submit(check, **case) for case in cases}
        pool.shutdown(cancel_futures=True)
