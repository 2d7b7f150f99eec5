"""Language identification by rank-order profiles.

Every language is known by its most frequent letter n-grams in order of
frequency. A document's own most frequent n-grams are ranked the same way, and
the language whose order differs least, by the sum of out-of-place distances,
is the answer.

N-grams have one to three symbols over a small alphabet: the letters a to z
without case, one symbol for everything that separates words, and 32 symbols for
the bytes of other letters. A trigram must have a letter in its middle, so word
beginnings and ends count as such and separators in a row do not.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillstar.llm.names import unused
from tillstar.llm.text_arrays import Slice, row_of, text_slices

PROFILE_SIZE = 400
UNDETERMINED = "und"

_SYMBOL = np.zeros(256, dtype=np.uint32)
_SYMBOL[97:123] = np.arange(1, 27)
_SYMBOL[65:91] = np.arange(1, 27)
_SYMBOL[128:] = 27 + (np.arange(128, 256) & 31)
_CODES = 1 << 19
_PAIRS, _TRIPLES = 1 << 6, 1 << 13
_MAX_ROWS = (1 << 32) // _CODES - 1


def _gram_counts(part: Slice, groups: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(group, n-gram code, count) of a slice; ``groups`` gives the group of each row."""
    # One separator around every row keeps n-grams from crossing rows.
    padded = np.zeros(len(part.data) + part.rows + 1, dtype=np.uint32)
    at = np.arange(len(part.data))
    row = row_of(part, at)
    padded[at + row + 1] = _SYMBOL[part.data]
    owner = np.zeros(len(padded), dtype=np.uint32)
    owner[at + row + 1] = groups[row]
    left, mid, right = padded[:-2], padded[1:-1], padded[2:]
    letter = mid > 0
    group = owner[1:-1][letter] * np.uint32(_CODES)
    left, mid, right = left[letter], mid[letter], right[letter]
    starts = left == 0
    keys = np.concatenate(
        [
            group + mid,
            group + (_PAIRS + (mid << 6) + right),
            (group + (_PAIRS + mid))[starts],
            group + (_TRIPLES + (left << 12) + (mid << 6) + right),
        ]
    )
    keys.sort()
    first = np.flatnonzero(np.r_[True, keys[1:] != keys[:-1]]) if len(keys) else np.zeros(0, np.int64)
    count = np.diff(np.r_[first, len(keys)])
    return keys[first] // _CODES, keys[first] % _CODES, count


def _slices(column) -> Iterator[Slice]:
    for part in text_slices(column):
        for row in range(0, part.rows, _MAX_ROWS):
            offsets = part.offsets[row : row + _MAX_ROWS + 1]
            yield Slice(part.first + row, part.data[offsets[0] : offsets[-1]], offsets - offsets[0])


def learn_profiles(labelled: DataFrame, text: str = "text", lang: str = "lang", size: int = PROFILE_SIZE) -> DataFrame:
    """(lang, code, rank): the ``size`` most frequent n-grams of every language, ranked from 0.

    Rows with a NULL language are ignored. Ties go to the smaller code. The
    result has at most ``size`` rows for each language.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[str, np.ndarray] = {}
        for batch in batches:
            langs = batch.column(1).dictionary_encode()
            names, groups = langs.dictionary.to_pylist(), langs.indices.to_numpy(zero_copy_only=False)
            for part in _slices(batch.column(0)):
                group, code, n = _gram_counts(part, groups[part.first : part.first + part.rows].astype(np.uint32))
                for k in np.unique(group):
                    total = totals.setdefault(names[k], np.zeros(_CODES, dtype=np.int64))
                    mine = group == k
                    total[code[mine]] += n[mine]
        for name, total in totals.items():
            code = np.flatnonzero(total)
            yield pa.RecordBatch.from_pydict({"lang": [name] * len(code), "code": code.astype(np.int32), "n": total[code]})

    rows = labelled.select(F.col(text).alias("text"), F.col(lang).alias("lang")).where("lang is not null")
    counts = rows.mapInArrow(count, "lang string, code int, n long").groupBy("lang", "code").agg(F.sum("n").alias("n"))
    order = Window.partitionBy("lang").orderBy(F.desc("n"), "code")
    ranked = counts.withColumn("rank", F.row_number().over(order) - 1)
    return ranked.where(F.col("rank") < size).select("lang", "code", "rank")


def identify_language(docs: DataFrame, profiles: DataFrame, text: str = "text", size: int = PROFILE_SIZE) -> DataFrame:
    """``docs`` with ``lang_pred`` and ``score`` added, replacing columns of those names.

    The score is 1 minus the distance as a share of the largest possible one.
    A text that is NULL or has no letter, and every text if there are no
    profiles, gets ``und`` and score 0. Ties go to the alphabetically first
    language. The profiles, a few hundred rows for each language, go to all tasks.
    """
    learned: dict[str, np.ndarray] = {}
    for row in profiles.orderBy("lang", "rank").collect():
        learned.setdefault(row["lang"], np.full(_CODES, -1, dtype=np.int32))[row["code"]] = row["rank"]
    names = sorted(learned)
    codes = [np.flatnonzero(learned[n] >= 0) for n in names]
    ranks = [learned[n][c] for n, c in zip(names, codes, strict=True)]

    kept = [c for c in docs.columns if c not in ("lang_pred", "score")]
    inner = docs.select(*[F.col(f"`{c}`") for c in kept], F.coalesce(F.col(text).rlike(r"\p{L}"), F.lit(False)).alias(unused("has_letter", kept)))
    schema = docs.select(*[F.col(f"`{c}`") for c in kept]).schema.add("lang_pred", "string").add("score", "double")
    text_at = kept.index(text)

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tables = []
        for code, rank in zip(codes, ranks, strict=True):
            table = np.full(_CODES, -1, dtype=np.int32)
            table[code] = rank
            tables.append(table)
        for batch in batches:
            best = np.zeros(batch.num_rows, dtype=np.int64)
            score = np.zeros(batch.num_rows)
            for part in _slices(batch.column(text_at)) if names else ():
                rows = slice(part.first, part.first + part.rows)
                best[rows], score[rows] = _closest(part, tables, size)
            letters = batch.column(len(kept)).to_numpy(zero_copy_only=False) & bool(names)
            score[~letters] = 0.0
            lang = pa.array(np.array([*names, UNDETERMINED], dtype=object)[np.where(letters, best, len(names))], pa.string())
            columns = [*batch.columns[: len(kept)], lang, pa.array(score)]
            yield pa.RecordBatch.from_arrays(columns, names=[*kept, "lang_pred", "score"])

    return inner.mapInArrow(predict, schema)


def _closest(part: Slice, tables: list[np.ndarray], size: int) -> tuple[np.ndarray, np.ndarray]:
    """Index of the nearest profile and the score, for every row of a slice."""
    row, code, count = _gram_counts(part, np.arange(part.rows, dtype=np.uint32))
    order = np.lexsort((code, -count, row))
    row, code = row[order].astype(np.int64), code[order]
    begins = np.searchsorted(row, np.arange(part.rows))
    rank = np.arange(len(row)) - begins[row]
    top = rank < size
    row, code, rank = row[top], code[top], rank[top]
    n = np.bincount(row, minlength=part.rows)
    distance = np.empty((len(tables), part.rows))
    for k, table in enumerate(tables):
        known = table[code]
        distance[k] = np.bincount(row, np.where(known < 0, size, np.abs(known - rank)), minlength=part.rows)
    best = distance.argmin(axis=0)
    return best, 1.0 - distance.min(axis=0) / np.maximum(n * size, 1)
