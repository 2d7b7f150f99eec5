"""Align the tokens that two tokenizers make of the same text.

Both sides cover the same bytes. An as-of merge finds for the start of each token
the token of the other side that covers it; done from both sides, this gives all
overlaps. Where two overlapping tokens end together, a group of tokens ends, and
every token of a group is linked to all of the other side's.

How many texts link a pair of ids tells how far the two vocabularies agree on it.
These counts are summed within tasks before they are shuffled. Texts get them
back chunk by chunk, each pair once for a chunk, so that a pair found in nearly
every text makes no task larger than others.
"""

from __future__ import annotations

import hashlib
import os
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pandas as pd
import pyarrow as pa
import sentencepiece
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillstar.llm.packing import TokenIds
from tillstar.session import fresh_dir

SLICE_BYTES = 1 << 20
CHUNK_BYTES = 1 << 23


class Tokenizers:
    """A byte-level tokenizer (left) and a piece tokenizer with byte fallback (right), with the bytes of their tokens."""

    def __init__(self, ranks_path: str, pieces_path: str):
        self.left = TokenIds(ranks_path)
        self.right = sentencepiece.SentencePieceProcessor(model_file=pieces_path)
        self.left_bytes = [self.left.any.decode_single_token_bytes(i) for i in range(self.left.any.n_vocab)]
        self.right_bytes = [self._piece(i) for i in range(self.right.get_piece_size())]
        self.left_sizes = np.array([len(b) for b in self.left_bytes])
        self.right_sizes = np.array([len(b) for b in self.right_bytes])
        # How an id is written at 2 * id within a group, and at 2 * id + 1 as the last of its side.
        self.left_names = np.array([f"{i}{sign}" for i in range(len(self.left_bytes)) for sign in ",|"], dtype=object)
        self.right_names = np.array([f"{i}{sign}" for i in range(len(self.right_bytes)) for sign in ",;"], dtype=object)

    def _piece(self, i: int) -> bytes:
        piece = self.right.id_to_piece(i)
        return bytes([int(piece[3:5], 16)]) if self.right.is_byte(i) else piece.replace("▁", " ").encode()

    def encode(self, texts: list[str | None]) -> tuple[list[np.ndarray], list[list[int]]]:
        """Ids of both sides for a space and the text; none where the text is NULL or empty, or the right side changes its bytes.

        The left side merges the bytes themselves, so it can't change them.
        """
        left, right = [], self.right.encode([text or "" for text in texts], num_threads=1)
        for at, text in enumerate(texts):
            if text and b"".join(map(self.right_bytes.__getitem__, right[at])) == (" " + text).encode():
                left.append(self.left(" " + text)[:-1])
            else:
                left.append(np.empty(0, np.uint32))
                right[at] = []
        return left, right


@dataclass
class Side:
    """One side's tokens of some texts in a row: ids, the text each belongs to, and the group, counted over all texts."""

    ids: np.ndarray
    text: np.ndarray
    group: np.ndarray

    def distinct(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """(group, id, times) for every distinct id of a group, by group."""
        keys, times = np.unique(self.group << 32 | self.ids, return_counts=True)
        return keys >> 32, keys & 0xFFFFFFFF, times


def _flat(ids: list) -> tuple[np.ndarray, np.ndarray]:
    sizes = np.fromiter(map(len, ids), np.int64, len(ids))
    return np.concatenate([np.empty(0, np.int64), *(np.array(one, np.int64) for one in ids)]), np.repeat(np.arange(len(ids)), sizes)


class Alignment:
    """The groups that the tokens of some texts form."""

    def __init__(self, tokenizers: Tokenizers, texts: list[str | None]):
        left, right = tokenizers.encode(texts)
        self.tokenizers, self.rows = tokenizers, len(texts)
        a, a_text = _flat(left)
        b, b_text = _flat(right)
        # Positions run on from text to text, equally on both sides.
        a_end, b_end = np.cumsum(tokenizers.left_sizes[a]), np.cumsum(tokenizers.right_sizes[b])
        a_rows = pd.DataFrame({"at": a_end - tokenizers.left_sizes[a], "text": a_text, "a": np.arange(len(a))})
        b_rows = pd.DataFrame({"at": b_end - tokenizers.right_sizes[b], "text": b_text, "b": np.arange(len(b))})
        a_last, b_last = np.zeros(len(a), dtype=bool), np.zeros(len(b), dtype=bool)
        for overlaps in (pd.merge_asof(a_rows, b_rows, on="at", by="text"), pd.merge_asof(b_rows, a_rows, on="at", by="text")):
            i, j = overlaps["a"].to_numpy(), overlaps["b"].to_numpy()
            ends = a_end[i] == b_end[j]
            a_last[i[ends]] = b_last[j[ends]] = True
        self.left = Side(a, a_text, np.cumsum(a_last) - a_last)
        self.right = Side(b, b_text, np.cumsum(b_last) - b_last)
        self.left_sizes = np.bincount(self.left.group)
        self.right_sizes = np.bincount(self.right.group)
        self.group_text = a_text[a_last]

    @cached_property
    def links(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """(text, pair, times), by text and pair: how often each text links a pair of ids. A pair is ``left << 32 | right``."""
        group, a, a_times = self.left.distinct()
        other, b, b_times = self.right.distinct()
        counts = np.bincount(other, minlength=len(self.right_sizes))
        begins = np.cumsum(counts) - counts
        met = counts[group]
        i = np.repeat(np.arange(len(a)), met)
        j = np.arange(len(i)) + np.repeat(begins[group] - (np.cumsum(met) - met), met)
        text, pair, times = self.group_text[group[i]], a[i] << 32 | b[j], a_times[i] * b_times[j]
        order = np.lexsort((pair, text))
        text, pair, times = text[order], pair[order], times[order]
        first = np.flatnonzero(np.r_[True, (text[1:] != text[:-1]) | (pair[1:] != pair[:-1])][: len(text)])
        return text[first], pair[first], np.add.reduceat(times, first) if len(first) else times

    def written(self) -> list[str]:
        """The groups of each text as ``a,a|b;a|b,b``: ids of the left, then of the right."""
        a_closes = np.r_[self.left.group[1:] != self.left.group[:-1], True][: len(self.left.ids)]
        b_closes = np.r_[self.right.group[1:] != self.right.group[:-1], True][: len(self.right.ids)]
        b_before = np.cumsum(self.right_sizes) - self.right_sizes
        a_upto = np.cumsum(self.left_sizes)
        parts = np.empty(len(a_closes) + len(b_closes), dtype=object)
        parts[np.arange(len(a_closes)) + b_before[self.left.group]] = self.tokenizers.left_names[2 * self.left.ids + a_closes]
        parts[np.arange(len(b_closes)) + a_upto[self.right.group]] = self.tokenizers.right_names[2 * self.right.ids + b_closes]
        cuts = np.searchsorted(self.left.text, np.arange(self.rows + 1)) + np.searchsorted(self.right.text, np.arange(self.rows + 1))
        return ["".join(parts[begin:end])[:-1] for begin, end in zip(cuts[:-1], cuts[1:], strict=True)]


def _slices(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.RecordBatch, list[str | None], int]]:
    """(rows, their texts, bytes) for some rows of a batch at a time; the text is the last column."""
    for batch in batches:
        sizes = np.cumsum(pa.compute.binary_length(batch.columns[-1]).fill_null(0).to_numpy(zero_copy_only=False).astype(np.int64))
        begin = 0
        while begin < batch.num_rows:
            before = int(sizes[begin - 1]) if begin else 0
            end = max(begin + 1, int(np.searchsorted(sizes, before + SLICE_BYTES, side="right")))
            some = batch.slice(begin, end - begin)
            yield some, some.columns[-1].to_pylist(), int(sizes[end - 1]) - before
            begin = end


def _paths(ranks: str | None, pieces: str | None) -> tuple[str, str]:
    return ranks or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"), pieces or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def _lists(values: np.ndarray, owner: np.ndarray, rows: int, kind: pa.DataType) -> pa.Array:
    """One list for each row, from values in order of their row."""
    return pa.ListArray.from_arrays(pa.array(np.searchsorted(owner, np.arange(rows + 1)), pa.int32()), pa.array(values, kind))


def align_texts(docs: DataFrame, ranks: str | None = None, pieces: str | None = None, key: str = "doc_id", text: str = "text") -> DataFrame:
    """(``key``, left_ids, right_ids, left_sizes, right_sizes) for every row: token ids, and how many of them each group takes.

    The left side encodes a space and the text, the right side adds the space
    itself; strings that name special tokens are ordinary text. Lists are empty
    for a NULL or empty text, and for one that a tokenizer doesn't give back byte
    by byte. Texts of any length are taken whole; repeated rows come back each
    time. ``ranks`` and ``pieces`` are files that all executors have, by default
    ``byte_bpe_50k.tiktoken`` and ``piece_bpe_32k.model`` in TOKENIZER_DIR.
    """
    paths = _paths(ranks, pieces)
    rows = docs.select(F.col(key), F.col(text))

    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizers = Tokenizers(*paths)
        for some, texts, _ in _slices(batches):
            found = Alignment(tokenizers, texts)
            columns = [
                _lists(found.left.ids, found.left.text, len(texts), pa.int32()),
                _lists(found.right.ids, found.right.text, len(texts), pa.int32()),
                _lists(found.left_sizes, found.group_text, len(texts), pa.int32()),
                _lists(found.right_sizes, found.group_text, len(texts), pa.int32()),
            ]
            yield pa.RecordBatch.from_arrays([some.column(0), *columns], names=[key, "left_ids", "right_ids", "left_sizes", "right_sizes"])

    kind = rows.schema[0].dataType.simpleString()
    return rows.mapInArrow(align, f"`{key}` {kind}, left_ids array<int>, right_ids array<int>, left_sizes array<int>, right_sizes array<int>")


def _rate(texts: pa.Table, pairs: pa.Table) -> pa.Table:
    """Look up the pairs of a chunk's texts, and sum what each text's links get."""
    order = np.argsort(pairs["pair"].to_numpy())
    known, count, best = (pairs[name].to_numpy(zero_copy_only=False)[order] for name in ("pair", "documents", "best"))
    links = texts["pairs"].combine_chunks()
    row = np.repeat(np.arange(len(texts)), pa.compute.list_value_length(links).to_numpy())
    at = np.searchsorted(known, links.flatten().to_numpy())
    times = texts["times"].combine_chunks().flatten().to_numpy()
    sums = np.zeros((2, len(texts)), dtype=np.int64)
    if len(at):
        np.add.at(sums[0], row, times * best[at])
        np.add.at(sums[1], row, times * count[at])
    kept = texts.drop_columns(["chunk", "pairs", "times"])
    return kept.append_column("n_best", pa.array(sums[0])).append_column("count_sum", pa.array(sums[1]))


def rate_alignment(docs: DataFrame, ranks: str | None = None, pieces: str | None = None, key: str = "doc_id", text: str = "text") -> DataFrame:
    """How the tokens of every text align, and how usual its links are in all texts.

    Returns ``key``, n_a, n_b (tokens of the left and right side), n_groups, n_links
    (pairs of tokens in one group), groups_sha256 (of all groups as text), n_best
    (links to the right id that most texts link with the left one, ties included)
    and count_sum (over links, how many texts hold the same pair of ids). Texts
    and files are treated as by ``align_texts``; without tokens, numbers are 0 and
    the digest is empty.
    """
    paths = _paths(ranks, pieces)
    rows = docs.select(F.col(key), F.col(text))
    spark = docs.sparkSession
    names = [key, "n_a", "n_b", "n_groups", "n_links", "groups_sha256"]
    numbers = f"`{key}` {rows.schema[0].dataType.simpleString()}, n_a long, n_b long, n_groups long, n_links long, groups_sha256 string"

    def summarise(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizers = Tokenizers(*paths)
        chunk, held = TaskContext.get().partitionId() << 33, 0
        for some, texts, size in _slices(batches):
            if held and held + size > CHUNK_BYTES:
                chunk, held = chunk + 1, 0
            held += size
            found, n = Alignment(tokenizers, texts), len(texts)
            owner, pair, times = found.links
            links = np.zeros(n, dtype=np.int64)
            np.add.at(links, found.group_text, found.left_sizes * found.right_sizes)
            tokens = [np.bincount(side, minlength=n) for side in (found.left.text, found.right.text, found.group_text)]
            digests = [hashlib.sha256(groups.encode()).hexdigest() if groups else "" for groups in found.written()]
            lists = _lists(pair, owner, n, pa.int64()), _lists(times, owner, n, pa.int64())
            columns = [some.column(0), *map(pa.array, (*tokens, links, digests, np.full(n, chunk))), *lists]
            yield pa.RecordBatch.from_arrays(columns, names=[*names, "chunk", "pairs", "times"])

    path = fresh_dir(spark, "alignment")
    rows.mapInArrow(summarise, f"{numbers}, chunk long, pairs array<long>, times array<long>").write.parquet(path)
    texts = spark.read.parquet(path)

    met = texts.select("chunk", F.explode("pairs").alias("pair")).groupBy("chunk", "pair").agg(F.count("*").alias("documents"))
    counts = met.groupBy("pair").agg(F.sum("documents").alias("documents")).withColumn("a", F.shiftright("pair", 32))
    highest = counts.groupBy("a").agg(F.max("documents").alias("highest"))
    rated = counts.join(highest, "a").select("pair", "documents", (F.col("documents") == F.col("highest")).alias("best"))
    pairs = met.select(F.col("chunk").alias("asked_by"), "pair").join(rated, "pair")
    return texts.groupBy("chunk").cogroup(pairs.groupBy("asked_by")).applyInArrow(_rate, f"{numbers}, n_best long, count_sum long")
