"""Helper column names that a caller's table doesn't use itself."""

from __future__ import annotations


def unused(name: str, columns: list[str]) -> str:
    """``name``, with underscores added until no column has it in any case."""
    taken = {c.lower() for c in columns}
    while name.lower() in taken:
        name += "_"
    return name
