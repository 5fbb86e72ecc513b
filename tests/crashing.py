"""Fault injection helpers that simulate a process crash at a chosen rename."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from unittest.mock import patch

import pytest

from panelcast.sources.storage import Location


@contextmanager
def crash_before_move_to(ending: str) -> Iterator[None]:
    """Inject a crash at the first rename to a path with suffix ``ending``, and expect the error."""
    original_move_to = Location.move_to

    def move_or_crash(source: Location, target: Location) -> None:
        if target.path.endswith(ending):
            raise OSError("simulated crash")
        original_move_to(source, target)

    with patch.object(Location, "move_to", move_or_crash):
        with pytest.raises(Exception, match="simulated crash"):
            yield


def completes_before_crash(job: Callable[[], object], max_renames: int) -> bool:
    """Run ``job``, crashing on any rename beyond ``max_renames``; return whether it completed."""
    original_move_to = Location.move_to
    remaining_renames = iter(range(max_renames))

    def move_or_crash(source: Location, target: Location) -> None:
        if next(remaining_renames, None) is None:
            raise InterruptedError("simulated crash")
        original_move_to(source, target)

    with patch.object(Location, "move_to", move_or_crash):
        try:
            job()
        except InterruptedError:
            return False
    return True
