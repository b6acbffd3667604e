"""Job exceptions and a context manager that attributes failures to a named step."""

from __future__ import annotations

import logging
from collections.abc import Iterator
from contextlib import contextmanager

log = logging.getLogger(__name__)


class InputError(ValueError):
    """An input table, file or configuration is missing, malformed or violates a constraint."""


class MalformedKeyError(InputError):
    """A line of the answer key is malformed."""

    def __init__(self, line_no: int, reason: str, line_text: str):
        super().__init__(
            f"line {line_no} of the answer key is malformed ({reason}): {line_text!r}"
        )
        self.line_no = line_no


class StepError(RuntimeError):
    """A named job step failed. The original exception is chained as `__cause__`."""


@contextmanager
def step(name: str) -> Iterator[None]:
    """Log the start of a job step and wrap failures in a `StepError` that names the step."""
    log.info("starting: %s", name)
    try:
        yield
    except StepError:
        raise
    except Exception as error:
        raise StepError(f"step '{name}' failed: {error}") from error
