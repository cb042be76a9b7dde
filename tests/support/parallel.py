"""Run parametrized test cases concurrently, since each case on tiny tables uses only one core."""

from collections.abc import Callable
from concurrent.futures import Future, ThreadPoolExecutor

import pytest


def run_cases(
    request: pytest.FixtureRequest, make_check: Callable[..., Callable[[], None]]
) -> dict[str, Future]:
    """Run all selected test cases that use the requesting fixture and return futures by test id.

    ``make_check`` takes a case's parameters and returns the check to run for it.
    """
    cases = [
        item
        for item in request.session.items
        if item.module is request.module and request.fixturename in item.fixturenames
    ]
    with ThreadPoolExecutor(6) as pool:
        return {
            case.nodeid: pool.submit(make_check(**case.callspec.params))
            for case in cases
        }
