"""Fault injection helpers that crash a job at a chosen ``StoredTable`` write."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from pathlib import Path

from pyspark.sql import DataFrame

from stowline.sources.stored_table import StoredTable


class Crash(Exception):
    """A simulated job failure."""


@dataclass
class _CrashPlan:
    writes_left: int
    finished: bool


_CRASH_PLANS: dict[Path, _CrashPlan] = {}


@contextmanager
def crash_at_write(folder: Path, number: int, finished: bool = True) -> Iterator[None]:
    """Crash at the n-th table write in ``folder``, leaving it uncommitted unless ``finished``."""
    _CRASH_PLANS[folder] = _CrashPlan(number, finished)
    try:
        yield
    finally:
        del _CRASH_PLANS[folder]


def with_crash_injection(write: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
    """Wrap a table's write method to raise the crashes scheduled by ``crash_at_write``."""

    def write_and_crash(table: StoredTable, *args, **kwargs) -> DataFrame:
        written_df = write(table, *args, **kwargs)
        if plan := _CRASH_PLANS.get(Path(table.path).parent):
            plan.writes_left -= 1
            if plan.writes_left <= 0:
                if not plan.finished:
                    max(Path(table.path).glob("*/_SUCCESS")).unlink()
                raise Crash
        return written_df

    return write_and_crash
