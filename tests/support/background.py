"""Run parametrized test cases concurrently. Jobs on small tables are mostly idle, so this saves minutes."""

from collections.abc import Callable
from concurrent.futures import Future, ThreadPoolExecutor

import pytest


def run_cases(
    request: pytest.FixtureRequest, param_name: str, run_case: Callable
) -> dict[object, Future]:
    """Return a future of `run_case` for each value of `param_name` among the selected tests in the fixture's scope."""
    items = (
        item
        for item in request.session.items
        if request.node in item.listchain() and hasattr(item, "callspec")
    )
    cases = dict.fromkeys(item.callspec.params[param_name] for item in items)
    with ThreadPoolExecutor(max_workers=6) as pool:
        return {case: pool.submit(run_case, case) for case in reversed(cases)}
