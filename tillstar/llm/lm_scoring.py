"""Score texts by a word trigram model learned from the same corpus.

Tokens are a text's words, with A-Z in lower case, and one end mark. A token's
probability mixes how often it followed the two words before it, how often the one
before it, and its share of all training tokens:

    (n(a b c) + PAIR * n(b c) + WORD * share(c)) / (n(a b) + PAIR * n(b) + WORD)

The upper part needs only counts of runs that end in c, the lower part only counts
of runs that end in b. So a text's score is a sum over its words of values that
each word's own counts give, whatever the size of the vocabulary. Words that the
training texts lack count as one event. Beside that score stands a plain baseline
of word frequencies.

The model is as large as the corpus is varied, so no task holds it whole. Tasks
send the words of every text, each with the two before it, by range of hash to the
task that builds this range's part of the trie (see ``ngram_trie``), looks the
words up there and returns each text's share of the score. Frequent words are
spread over all ranges by the word before them; their own counts, of which there
are a few for each range, go to all tasks. The words before are known by 32 bits
of their hash.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type

from tillstar.llm.ngram_trie import TrigramTrie
from tillstar.llm.packets import pack, range_count, range_of, to_ranges, unpack
from tillstar.llm.text_arrays import Slice, mix64, row_of, span_hashes, text_slices, word_bounds

# Chosen by likelihood on a fifth of the training texts, with counts from the rest of them.
PAIR = 0.001
WORD = 3.0
FREQUENT = 8  # words with over 1/8 of a range's even share of tokens are spread
_MERGED = 1 << 20
_START = np.uint32(1)
_END = np.uint64(0)


def mix(triples, pairs, words):
    """Weighted counts of a run of three words, of two, and of one."""
    return triples + PAIR * pairs + WORD * words


def _tokens(part: Slice) -> tuple[np.ndarray, np.ndarray]:
    """Row and hash of every token; a row's end mark follows its words."""
    begins, ends = word_bounds(part)
    rows = row_of(part, begins)
    at = np.arange(len(begins)) + rows
    owner = np.zeros(len(begins) + part.rows, dtype=np.int64)
    hashes = np.full(len(owner), _END, dtype=np.uint64)
    hashes[at] = np.maximum(span_hashes(part, begins, ends), np.uint64(1))
    owner = np.repeat(np.arange(part.rows), np.bincount(rows, minlength=part.rows) + 1)
    return owner, hashes


def count_words(texts: DataFrame, text: str = "text") -> DataFrame:
    """(word, n) for the hash of every token in the texts; the end mark is word 0."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found, held = [], 0
        for batch in batches:
            for part in text_slices(batch.column(0)):
                found.append(np.unique(_tokens(part)[1], return_counts=True))
                held += len(found[-1][0])
                if held > 2_000_000:
                    yield _merged(found)
                    found, held = [], 0
        if found:
            yield _merged(found)

    return texts.select(F.col(text)).mapInArrow(count, "word long, n long").groupBy("word").agg(F.sum("n").alias("n"))


def _merged(counts: list[tuple[np.ndarray, np.ndarray]]) -> pa.RecordBatch:
    words, inverse = np.unique(np.concatenate([w for w, _ in counts]), return_inverse=True)
    n = np.bincount(inverse, np.concatenate([n for _, n in counts]), minlength=len(words))
    return pa.RecordBatch.from_pydict({"word": words.view(np.int64), "n": n.astype(np.int64)})


def _before(owner: np.ndarray, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The word before each token and the one before that, by 32 bits of their hashes."""
    first = np.r_[True, owner[1:] != owner[:-1]][: len(owner)]
    one = np.where(first, _START, np.roll(hashes, 1).astype(np.uint32))
    return one, np.where(first, _START, np.roll(one, 1))


def _distinct(events: list[tuple[np.ndarray, ...]]) -> tuple[np.ndarray, ...]:
    """Sorted distinct (word, one before, two before), and the sum of n for each."""
    word, one, two, n = (np.concatenate(x) for x in zip(*events, strict=True))
    order = np.lexsort((two, one, word))
    word, one, two, n = word[order], one[order], two[order], n[order]
    first = np.flatnonzero(np.r_[True, (word[1:] != word[:-1]) | (one[1:] != one[:-1]) | (two[1:] != two[:-1])][: len(word)])
    return word[first], one[first], two[first], np.add.reduceat(n, first) if len(first) else n


@dataclass(frozen=True)
class Vocabulary:
    """What all tasks know of the training texts: their size, and how often the most frequent words occur."""

    tokens: int
    kinds: int
    texts: int
    frequent: np.ndarray
    times: np.ndarray

    @classmethod
    def learn(cls, texts: DataFrame, text: str = "text") -> Vocabulary:
        counts = count_words(texts, text).checkpoint()
        total = counts.agg(F.sum("n"), F.count("*"), F.sum(F.when(F.col("word") == 0, F.col("n")))).first()
        tokens, kinds, ends = (x or 0 for x in total)
        # At most FREQUENT words for each range can be this frequent.
        top = counts.where(F.col("n") > tokens / (FREQUENT * range_count(texts.sparkSession))).toArrow()
        words, times = top["word"].to_numpy().view(np.uint64), top["n"].to_numpy()
        order = np.argsort(words)
        return cls(tokens, kinds, ends, words[order], times[order])

    def share(self, count: np.ndarray | int) -> np.ndarray | float:
        """Smoothed share of all training tokens."""
        return (count + 0.5) / (self.tokens + 0.5 * (self.kinds + 1))

    def ranges_of(self, hashes: np.ndarray, one: np.ndarray, ranges: int) -> np.ndarray:
        spread = mix64(hashes + one.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15))
        return range_of(np.where(np.isin(hashes, self.frequent), spread, hashes), ranges)

    def trie_of(self, events: tuple[np.ndarray, ...]) -> tuple[np.ndarray, TrigramTrie]:
        """How often each word of a range occurs, and the trie of the range, in the form in which it can be mapped."""
        kinds = np.union1d(events[0], self.frequent)
        count = np.bincount(np.searchsorted(kinds, events[0]), events[3], minlength=len(kinds)).astype(np.int64)
        count[np.searchsorted(kinds, self.frequent)] = self.times
        trie = TrigramTrie.build(kinds, count, self.share(count), events, mix)
        return count, TrigramTrie.view(np.frombuffer(trie.to_bytes(), dtype=np.uint8))


def score_texts(docs: DataFrame, training: str, known: Vocabulary, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Model and baseline scores of every text, learned from rows where the boolean column ``training`` holds.

    ``known`` must come from the same rows. Returns one row for each row of
    ``docs``: ``key``, ``training``, n_tokens, n_known (tokens that occur in
    training texts), train_tokens, base_score and score, both base-10
    logarithms. A NULL text is read as an empty one, which consists of its end
    mark. Repeated rows and keys are scored one by one.
    """
    spark = docs.sparkSession
    ranges = range_count(spark)
    shared = spark.sparkContext.broadcast(known)
    rows = docs.select(F.col(key).alias("id"), F.col(training).alias("training"), F.col(text).alias("text"))
    id_type = rows.schema["id"].dataType
    id_arrow = to_arrow_type(id_type)
    per_text = f"row long, id {id_type.simpleString()}, training boolean, n_tokens long"
    kinds = {"part": pa.int32(), "row": pa.int64(), "id": id_arrow, "training": pa.bool_(), "n_tokens": pa.int64(), "packet": pa.binary()}

    def some(n: int, **columns) -> pa.RecordBatch:
        return pa.RecordBatch.from_pydict({c: columns.get(c, pa.nulls(n, kind)) for c, kind in kinds.items()})

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        task = TaskContext.get().partitionId()
        row, home = task << 33, task
        for batch in batches:
            trained = batch.column(1).to_numpy(zero_copy_only=False).astype(bool)
            for part in text_slices(batch.column(2)):
                here = slice(part.first, part.first + part.rows)
                home = (home + 1) % ranges  # where the scores of these texts come together
                owner, hashes = _tokens(part)
                one, two = _before(owner, hashes)
                yield some(
                    part.rows,
                    part=pa.array([home] * part.rows, pa.int32()),
                    row=pa.array(row + np.arange(part.rows)),
                    id=batch.column(0)[here],
                    training=batch.column(1)[here],
                    n_tokens=pa.array(np.bincount(owner, minlength=part.rows)),
                )
                order = np.lexsort((one, hashes))  # equal words side by side take little room in a shuffle
                owner, hashes, one, two = owner[order].astype(np.uint16), hashes[order], one[order], two[order]
                to = shared.value.ranges_of(hashes, one, ranges)
                for flag in (True, False):
                    chosen = trained[here][owner] == flag
                    packets = list(pack(to[chosen], hashes[chosen], one[chosen], two[chosen], owner[chosen]))
                    yield some(
                        len(packets),
                        part=pa.array([p for p, _ in packets], pa.int32()),
                        row=pa.array([row] * len(packets), pa.int64()),
                        training=pa.array([flag] * len(packets), pa.bool_()),
                        n_tokens=pa.array([home] * len(packets), pa.int64()),
                        packet=pa.array([p for _, p in packets], pa.binary()),
                    )
                row += part.rows

    def look_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def entries(packet: pa.Scalar) -> list[np.ndarray]:
            return unpack(packet.as_buffer(), np.uint64, np.uint32, np.uint32, np.uint16)

        none = [np.zeros(0, kind) for kind in (np.uint64, np.uint32, np.uint32, np.int64)]
        asked, events, held = [], [tuple(none)], 0
        for batch in batches:
            yield batch.filter(batch.column("packet").is_null())
            asked.append(batch.filter(batch.column("packet").is_valid()))
            for trained, packet in zip(asked[-1].column("training"), asked[-1].column("packet"), strict=True):
                if trained.as_py():
                    word, one, two, _ = entries(packet)
                    events.append((word, one, two, np.ones(len(word), dtype=np.int64)))
                    held += len(word)
                if held > _MERGED + 2 * len(events[0][0]):
                    events, held = [_distinct(events)], 0
        count, trie = shared.value.trie_of(_distinct(events))
        del events
        for batch in asked:
            sums = []
            for packet in batch.column("packet"):
                word, one, two, owner = entries(packet)
                index, upper, lower = trie.look_up(word, one, two, unknown)
                known = index >= 0
                plain = np.full(len(word), np.log10(0.5))
                plain[known] = np.log10(count[index[known]] + 0.5)
                texts, owner = np.unique(owner, return_inverse=True)
                score = np.bincount(owner, upper - np.where(word == _END, 0, lower))
                numbers = texts, np.bincount(owner, known).astype(np.int64), np.bincount(owner, plain), score
                sums.append(b"".join(x.tobytes() for x in numbers))
            yield some(len(sums), part=batch.column("n_tokens").cast(pa.int32()), row=batch.column("row"), packet=pa.array(sums, pa.binary()))

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        texts, found = [], []
        for batch in batches:
            texts.append(batch.filter(batch.column("packet").is_null()))
            for first, packet in zip(batch.column("row"), batch.column("packet"), strict=True):
                if packet.is_valid:
                    offsets, *sums = unpack(packet.as_buffer(), np.uint16, np.int64, np.float64, np.float64)
                    found.append((first.as_py() + offsets.astype(np.int64), *sums))
        if not texts or not found:
            return
        rows, *sums = (np.concatenate(x) for x in zip(*found, strict=True))
        rows, owner = np.unique(rows, return_inverse=True)
        sums = [np.bincount(owner, x) for x in sums]
        for batch in texts:
            at = np.searchsorted(rows, batch.column("row").to_numpy())
            columns = [*batch.columns[2:5], pa.array(sums[0][at].astype(np.int64)), pa.array(sums[1][at]), pa.array(sums[2][at] - start)]
            yield pa.RecordBatch.from_arrays(columns, names=["id", "training", "n_tokens", "known", "base", "model"])

    unknown = float(np.log10(mix(0, 0, known.share(0)))), float(np.log10(mix(0, 0, 1)))
    start = float(np.log10(mix(known.texts, known.texts, 1)))
    packets = f"part int, {per_text}, packet binary"
    looked_up = to_ranges(rows.mapInArrow(read, packets), ranges).mapInArrow(look_up, packets)
    per_row = to_ranges(looked_up, ranges).mapInArrow(add_up, f"{per_text.removeprefix('row long, ')}, known long, base double, model double")
    base_all = float(np.log10(known.tokens + 0.5 * (known.kinds + 1)))
    return per_row.select(
        F.col("id").alias(key),
        F.col("training").alias(training),
        "n_tokens",
        F.col("known").alias("n_known"),
        F.lit(known.tokens).cast("long").alias("train_tokens"),
        (F.col("base") - F.col("n_tokens") * base_all).alias("base_score"),
        F.col("model").alias("score"),
    )
