"""Fault injection helpers that interrupt jobs at specific points."""

from __future__ import annotations

from collections.abc import Callable
from itertools import count
from unittest.mock import patch

from keyferry.sources import files


def run_with_publish_failures(job: Callable[[], object]) -> int:
    """Retry a job until it succeeds, letting each attempt publish only one table version.

    Every attempt but the last fails with its next version written but not yet published.
    Returns the number of failed attempts.
    """
    publish = files.create_text
    for failure_count in count():
        with patch.object(files, "create_text", _fail_after_first_call(publish)):
            try:
                job()
            except InterruptedError:
                assert failure_count < 20, "the job makes no progress"
            else:
                return failure_count


def _fail_after_first_call(func: Callable) -> Callable:
    call_counter = count()

    def wrapper(*args: object) -> None:
        if next(call_counter):
            raise InterruptedError
        func(*args)

    return wrapper
