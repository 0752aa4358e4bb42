"""Default parameter values shared across queries."""

from __future__ import annotations

from datetime import datetime

PAGE_SIZE = 25


def resolve_as_of(as_of: datetime | None) -> datetime:
    """Return ``as_of``, defaulting to the current local time."""
    return as_of or datetime.now()
