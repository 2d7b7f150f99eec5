"""Pack tokenised documents into training sequences of even cost and little padding.

Attention makes a long stretch of one document cost more than the same tokens
in many short ones: a piece of n tokens is taken to cost ``n + n * n / SCALE``.
Pieces are assigned from the longest down, each to the sequence that costs least
so far among those with room for it. A piece that fits nowhere is cut and fills
the emptiest sequence, so a pool of documents leaves at most one partly filled.

A pool is what one task reads in a row, up to ``POOL_TOKENS``. Pools don't depend
on each other: texts are tokenised once, where they are read, and never shuffled.
"""

from __future__ import annotations

import base64
import os
import re
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

LENGTH = 2048
SCALE = 2048.0
POOL_TOKENS = 1 << 20
SEPARATOR = 1
ADDED = ("<|endoftext|>",)


# How texts are split before byte pairs are merged. A run of white space gives its last character to what
# follows; in texts without such runs the shorter second pattern splits alike and much faster.
_SPLIT = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
_SPLIT_SINGLE_SPACES = _SPLIT.replace(r"\s+(?!\S)|", "")
_SPACE_RUN = re.compile(r"\s\s")


class TokenIds:
    """Byte-pair token ids of texts, from a file of ranks; ``added`` tokens have the ids after these and are found as they stand."""

    def __init__(self, ranks_path: str, added: tuple[str, ...] = ()):
        with open(ranks_path, "rb") as file:
            ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, file)}
        self.any, self.single = (
            tiktoken.Encoding(name, pat_str=pattern, mergeable_ranks=ranks, special_tokens={t: len(ranks) + k for k, t in enumerate(added)})
            for name, pattern in (("any", _SPLIT), ("single", _SPLIT_SINGLE_SPACES))
        )

    def __call__(self, text: str | None) -> np.ndarray:
        """Ids of the text and a separator; NULL counts as empty."""
        text = text or ""
        encoding = self.any if _SPACE_RUN.search(text) else self.single
        return np.array([*encoding.encode(text, allowed_special="all"), SEPARATOR], dtype="<u4")


def assign(lengths: np.ndarray, length: int = LENGTH) -> list[tuple[int, int, int, int, int]]:
    """(document, start, size, sequence, offset) of every piece, for documents of these lengths."""
    count = -(-int(lengths.sum()) // length)
    room = np.full(count, length, dtype=np.int64)
    cost = np.zeros(count)
    pieces = [(min(length, int(n) - at), doc, at) for doc, n in enumerate(lengths) for at in range(0, int(n), length)]
    pieces.sort(key=lambda p: (-p[0], p[1], p[2]))
    out = []
    for size, doc, start in pieces:
        while size:
            target = int(np.where(room >= size, cost, np.inf).argmin())
            if room[target] < size:
                target = int(room.argmax())
            part = min(size, int(room[target]))
            out.append((doc, start, part, target, length - int(room[target])))
            room[target] -= part
            cost[target] += part + part * part / SCALE
            start, size = start + part, size - part
    return out


def pack_documents(docs: DataFrame, tokenizer: str | None = None, key: str = "doc_id", text: str = "text", length: int = LENGTH) -> DataFrame:
    """One row for each piece of a document: where its tokens lie in the document and in which sequence.

    Returns ``key``, start, length, ids_crc32 (of the ids as little-endian
    32-bit numbers), doc_tokens, sequence_id and offset. Every document ends with
    a separator, so an empty or NULL text is one token long. Repeated rows are
    packed one by one. ``tokenizer`` is a file of byte-pair ranks that all
    executors have, by default ``byte_bpe_50k.tiktoken`` in the folder that
    TOKENIZER_DIR names.
    """
    path = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    rows = docs.select(F.col(key), F.col(text))
    kind = rows.schema[0].dataType.simpleString()

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = TokenIds(path, ADDED)
        sequence = TaskContext.get().partitionId() << 33
        keys: list = []
        ids: list[np.ndarray] = []
        held = 0
        for batch in batches:
            for k, one in zip(batch.column(0), batch.column(1), strict=True):
                keys.append(k)
                ids.append(encode(one.as_py()))
                held += len(ids[-1])
                if held >= POOL_TOKENS:
                    yield pool(keys, ids, sequence)
                    sequence += -(-held // length)
                    keys, ids, held = [], [], 0
        if ids:
            yield pool(keys, ids, sequence)

    def pool(keys: list, ids: list[np.ndarray], sequence: int) -> pa.RecordBatch:
        sizes = np.array([len(x) for x in ids])
        doc, start, size, target, offset = map(np.array, zip(*assign(sizes, length), strict=True))
        crc = [zlib.crc32(ids[d][s : s + n].tobytes()) for d, s, n in zip(doc, start, size, strict=True)]
        names = [key, "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset"]
        owners = pa.array([k.as_py() for k in keys], keys[0].type).take(pa.array(doc))
        return pa.RecordBatch.from_arrays([owners, *map(pa.array, (start, size, np.array(crc, np.int64), sizes[doc], target + sequence, offset))], names=names)

    return rows.mapInArrow(pack, f"`{key}` {kind}, start long, length long, ids_crc32 long, doc_tokens long, sequence_id long, offset long")
