"""Isolate failures to individual surveys or files during batch processing."""

from collections.abc import Callable, Iterator, Sequence
from typing import NamedTuple

# Statuses, in order: missing file, invalid file contents, storage I/O error, exception in a step.
ABSENT = "no_data"
UNREADABLE = "unreadable"
STORAGE_ERROR = "storage_error"
FAILED = "failed"


class Problem(NamedTuple):
    """Failure status and reason for an unusable file or survey."""

    status: str
    reason: str


def format_error(error: Exception) -> str:
    """Return the exception type and the first line of its message."""
    first_line = str(getattr(error, "java_exception", error)).strip().partition("\n")[0]
    return f"{type(error).__name__}: {first_line}"


def run_with_failure_isolation[Item, Result](
    func: Callable[[Sequence[Item]], Result], items: Sequence[Item]
) -> Iterator[tuple[Sequence[Item], Result | Exception]]:
    """Apply ``func`` to all items as one batch, recursively bisecting any batch that fails.

    Yields each successful batch with its result and each failed single-item batch with its error.
    """
    try:
        outcome = func(items)
    except Exception as error:
        outcome = error
    if isinstance(outcome, Exception) and len(items) > 1:
        yield from run_with_failure_isolation(func, items[: len(items) // 2])
        yield from run_with_failure_isolation(func, items[len(items) // 2 :])
    else:
        yield items, outcome
