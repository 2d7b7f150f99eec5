"""Surrogate keys: lower-case hex md5 of pipe-joined text parts.

``concat`` propagates NULL, so a NULL part gives a NULL key; that is the
warehouse's rule for every key but the category key, which reads a NULL group
as empty text. ``concat_ws`` would silently skip NULL parts and is not used.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

SEPARATOR = "|"


def _as_text(part: Column | str) -> Column:
    column = F.col(part) if isinstance(part, str) else part
    return column.cast("string")


def surrogate_key(*parts: Column | str, null_as: str | None = None) -> Column:
    """md5 over ``part1|part2|...``; NULL parts give NULL unless ``null_as`` is set."""
    texts = [_as_text(p) for p in parts]
    if null_as is not None:
        texts = [F.coalesce(t, F.lit(null_as)) for t in texts]
    pieces: list[Column] = []
    for i, text in enumerate(texts):
        if i:
            pieces.append(F.lit(SEPARATOR))
        pieces.append(text)
    return F.md5(F.concat(*pieces))


def category_key(group: Column | str, category: Column | str) -> Column:
    """Key of a (group, category) pair: a NULL group reads as empty text."""
    return F.md5(F.concat(F.coalesce(_as_text(group), F.lit("")), F.lit(SEPARATOR), _as_text(category)))
