"""Fault injection helpers for failing a job at a chosen point."""

from collections.abc import Iterator
from contextlib import AbstractContextManager, contextmanager
from itertools import count
from unittest.mock import patch

import pytest

from tollmark.sinks.tables import VersionedTable


@contextmanager
def stops_at(
    owner: object, name: str, call: int = 1, *, after: bool = False
) -> Iterator[None]:
    """Inject a failure before or after the nth call to a function and assert that the block raises it."""
    original = getattr(owner, name)
    call_counter = count(1)

    def inject_failure(*args, **kwargs):
        if next(call_counter) != call:
            return original(*args, **kwargs)
        if after:
            original(*args, **kwargs)
        raise RuntimeError("simulated outage")

    with patch.object(owner, name, inject_failure), pytest.raises(
        Exception, match="simulated outage"
    ):
        yield


def expect_failure_at_commit(
    call: int = 1, *, after: bool = False
) -> AbstractContextManager:
    """Inject and expect a failure just before or after the nth table commit, once the data has been written."""
    return stops_at(VersionedTable, "_commit", call, after=after)
