"""Aligned tokens against a plain walk through both token lists."""

import hashlib
import os
from collections import Counter

import pytest
from tokenizers import Tokenizer

from tillstar.llm import token_alignment
from tillstar.llm.token_alignment import Tokenizers, align_texts, rate_alignment

# Made up for the test: odd spaces, other scripts, names of special tokens, a sign that one side can't give back.
TEXTS = [
    "The quick brown fox jumps over the lazy dog.",
    "the quick brown fox jumps again and again",
    "  two  blanks\n\nand\tlines  ",
    "naïve café 12345 — 你好，世界 🙂",
    "end <|endoftext|> next <s> </s> <unk>",
    "a▁b",
    "x" * 5000 + " " * 300 + "1" * 700,
    "",
    None,
    "The quick brown fox jumps over the lazy dog.",
]


@pytest.fixture(scope="module")
def folder():
    return os.environ["TOKENIZER_DIR"]


@pytest.fixture(scope="module")
def expected(folder):
    left = Tokenizer.from_file(os.path.join(folder, "byte_bpe_50k.json"))
    left.encode_special_tokens = True
    known = Tokenizers(os.path.join(folder, "byte_bpe_50k.tiktoken"), os.path.join(folder, "piece_bpe_32k.model"))
    rows = []
    for text in TEXTS:
        groups, a, b = [], [], []
        if text and "▁" not in text:
            ids = left.encode(" " + text, add_special_tokens=False).ids, known.right.encode(text)
            a_at = b_at = 0
            queues = [list(side) for side in ids]
            while queues[0] or queues[1]:
                if a_at <= b_at:
                    a.append(queues[0].pop(0))
                    a_at += len(known.left_bytes[a[-1]])
                else:
                    b.append(queues[1].pop(0))
                    b_at += len(known.right_bytes[b[-1]])
                if a_at == b_at:
                    groups.append((a, b))
                    a, b = [], []
            assert not a and not b and a_at == len(text.encode()) + 1
        rows.append(groups)
    return rows


def table(spark, texts):
    return spark.createDataFrame([(k, t, 1, "x") for k, t in enumerate(texts)], "doc_id long, text string, chunk int, pairs string")


def test_groups_equal_a_plain_walk(spark, expected):
    for row in align_texts(table(spark, TEXTS)).collect():
        a, b, groups = iter(row.left_ids), iter(row.right_ids), []
        for n, m in zip(row.left_sizes, row.right_sizes, strict=True):
            groups.append(([next(a) for _ in range(n)], [next(b) for _ in range(m)]))
        assert groups == expected[row.doc_id]
        assert next(a, None) is None and next(b, None) is None


def test_ratings_equal_plain_counts(spark, expected, monkeypatch):
    monkeypatch.setattr(token_alignment, "CHUNK_BYTES", 100)
    monkeypatch.setattr(token_alignment, "SLICE_BYTES", 60)
    links = [Counter((i, j) for a, b in groups for i in a for j in b) for groups in expected]
    held = Counter(pair for one in links for pair in one)
    highest = {}
    for (i, _), n in held.items():
        highest[i] = max(highest.get(i, 0), n)
    want = []
    for k, (groups, one) in enumerate(zip(expected, links, strict=True)):
        written = ";".join(",".join(map(str, a)) + "|" + ",".join(map(str, b)) for a, b in groups)
        best = sum(n for pair, n in one.items() if held[pair] == highest[pair[0]])
        sizes = sum(len(a) for a, _ in groups), sum(len(b) for _, b in groups), len(groups), sum(one.values())
        want.append((k, *sizes, hashlib.sha256(written.encode()).hexdigest() if written else "", best, sum(n * held[pair] for pair, n in one.items())))
    assert sorted(map(tuple, rate_alignment(table(spark, TEXTS)).collect())) == want


def test_no_texts(spark):
    assert rate_alignment(table(spark, TEXTS).where("false")).count() == 0
    assert align_texts(table(spark, [None, ""])).where("size(left_ids) > 0").count() == 0
