"""Logging of what jobs have done."""

import logging
import time
from collections.abc import Callable
from functools import wraps
from typing import ParamSpec, TypeVar

_Arguments = ParamSpec("_Arguments")
_Report = TypeVar("_Report")


def logged(job: Callable[_Arguments, _Report]) -> Callable[_Arguments, _Report]:
    """Have a job log its report and duration, besides returning the report."""

    @wraps(job)
    def run(*args: _Arguments.args, **kwargs: _Arguments.kwargs) -> _Report:
        started = time.monotonic()
        report = job(*args, **kwargs)
        logging.getLogger(job.__module__).info(
            "%s took %.1f s: %s", job.__name__, time.monotonic() - started, report
        )
        return report

    return run
