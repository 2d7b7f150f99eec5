"""Groups of similar items, from buckets in which all similar pairs meet.

Comparing all pairs of a bucket costs the square of its size, and large buckets
mostly hold copies of one thing. So each item is first compared with one other in
each of its buckets. Buckets that still hold items of several groups go on to
further rounds: tasks compare small sketches of their items, which rule out
nearly all pairs that are not similar, and each item is verified against the
closest one of another group. When a round links nothing more, all pairs that the
sketches leave between different groups are verified, so no link is missed.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillstar.operators.graph import link_components
from tillstar.session import stored

CROWDED = 4096


class Sketches:
    """Bit sets of one or more 64-bit words; wider ones fold to half their width by XOR of their halves."""

    def __init__(self, sketches: pa.Array):
        self.words = pa.compute.list_value_length(sketches).to_numpy(zero_copy_only=False)
        flat = sketches.flatten().to_numpy(zero_copy_only=False).view(np.uint64)
        begins = np.cumsum(self.words) - self.words
        self.tables = {}
        rows, table = np.zeros(0, np.int64), None
        width, least = int(self.words.max()), int(self.words.min())
        while width >= least:
            own = np.flatnonzero(self.words == width)
            mine = flat[begins[own][:, None] + np.arange(width)]
            table = mine if table is None else np.concatenate([table[:, :width] ^ table[:, width:], mine])
            rows = np.r_[rows, own]
            place = np.zeros(len(self.words), dtype=np.int64)
            place[rows] = np.arange(len(rows))
            self.tables[width] = place, table
            width //= 2

    def differ(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """In how many bits the pairs differ, at the smaller width of the two."""
        width = np.minimum(self.words[a], self.words[b])
        out = np.zeros(len(a), dtype=np.int64)
        for w in np.unique(width):
            place, table = self.tables[w]
            some = width == w
            out[some] = np.bitwise_count(table[place[a[some]]] ^ table[place[b[some]]]).sum(axis=1)
        return out


def _close_pairs(rows: DataFrame, ratio: float, allowed: Callable[..., np.ndarray], closest: bool) -> DataFrame:
    """Pairs (a, b) of different components in one bucket whose sketches are close enough; ``closest``: one for each item."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        batches = [batch for batch in batches if batch.num_rows]
        if not batches:
            return
        table = pa.Table.from_batches(batches).combine_chunks()
        names = ("bucket", "i", "j", "side", "item", "n", "odd", "component")
        order = np.lexsort([table[c].to_numpy() for c in ("n", "j", "i", "bucket")])
        bucket, i, j, side, item, n, odd, component = (table[c].to_numpy()[order] for c in names)
        sketches = Sketches(table["sketch"].combine_chunks().take(pa.array(order)))
        new = np.r_[True, (bucket[1:] != bucket[:-1]) | (i[1:] != i[:-1]) | (j[1:] != j[:-1])]
        group = np.cumsum(new)
        end = np.searchsorted(group, group, side="right")
        best, other = np.full(len(item), 1 << 40), np.zeros(len(item), dtype=np.int64)
        found, held = [np.zeros((0, 2), dtype=np.int64)], 0
        left, step = np.arange(len(item)), 0
        while len(left):
            step += 1
            left = left[left + step < end[left]]
            left = left[n[left] >= ratio * n[left + step]]
            a = left[(component[left] != component[left + step]) & ((i[left] == j[left]) | (side[left] != side[left + step]))]
            b = a + step
            apart = sketches.differ(a, b)
            near = apart <= allowed(n[a], odd[a], n[b], odd[b])
            a, b, apart = a[near], b[near], apart[near]
            if closest:
                for one, two in ((a, b), (b, a)):
                    nearer = apart < best[one]
                    best[one[nearer]], other[one[nearer]] = apart[nearer], item[two[nearer]]
                continue
            found.append(np.column_stack([np.minimum(item[a], item[b]), np.maximum(item[a], item[b])]))
            held += len(a)
            if held > 1_000_000:
                found = [np.unique(np.concatenate(found), axis=0)]
                held = len(found[0]) // 2
        if closest:
            some = np.flatnonzero(best < 1 << 40)
            some = some[np.lexsort((other[some], best[some], item[some]))]
            some = some[np.r_[True, item[some][1:] != item[some][:-1]]] if len(some) else some
            pairs, apart = np.column_stack([item[some], other[some]]), best[some]
        else:
            pairs = np.unique(np.concatenate(found), axis=0)
            apart = np.zeros(len(pairs), dtype=np.int64)
        yield pa.RecordBatch.from_arrays([pa.array(pairs[:, 0]), pa.array(pairs[:, 1]), pa.array(apart)], names=["a", "b", "apart"])

    pairs = rows.repartition("bucket", "i", "j").mapInArrow(read, "a long, b long, apart long")
    if closest:
        pairs = pairs.groupBy("a").agg(F.min(F.struct("apart", "b")).alias("c")).select("a", F.col("c.b").alias("b"))
    return pairs.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct()


def similar_groups(
    meet: DataFrame,
    verify: Callable[[DataFrame], DataFrame],
    ratio: float,
    sketched: Callable[[DataFrame], DataFrame],
    allowed: Callable[..., np.ndarray],
    possible=None,
) -> DataFrame:
    """(item, component) for items linked to others; component = the smallest item reachable.

    ``meet`` has rows (bucket, item, n, odd) and is read several times; a bucket's
    item with the smallest ``odd`` is the one that the others are compared with
    first. ``possible`` may rule out such pairs by a condition on the item's columns
    and the struct ``c`` of its centre's. ``verify`` takes distinct pairs (a, b) and
    returns those that are similar. Items whose sizes n differ by more than
    ``ratio`` are known not to be. ``sketched`` adds an array<long>
    column ``sketch`` to rows with a column ``item``, and ``allowed`` tells from
    (n, odd, n, odd) in how many bits the sketches of similar items may differ.
    """
    traits = [c for c in meet.columns if c not in ("bucket", "odd", "n", "item")]
    centre = meet.groupBy("bucket").agg(F.min(F.struct("odd", "n", "item", *traits)).alias("c"), F.count("*").alias("k")).where("k > 1").drop("k")
    near = F.least("n", "c.n") >= F.greatest("n", "c.n") * ratio
    first = stored(
        meet.join(centre, "bucket")
        .where((F.col("c.item") != F.col("item")) & (near if possible is None else near & possible))
        .select(F.col("c.item").alias("a"), F.col("item").alias("b"))
        .distinct()
    )
    linked = stored(link_components(stored(verify(first))).toDF("item", "component"))
    closest, refused = True, None
    while True:
        labelled = meet.join(linked, "item", "left").withColumn("component", F.coalesce("component", "item"))
        mixed = labelled.groupBy("bucket").agg(F.min("component").alias("x"), F.max("component").alias("y"), F.ceil(F.count("*") / CROWDED).alias("parts"))
        rows = labelled.join(mixed.where("x <> y").select("bucket", "parts"), "bucket")
        # A crowded bucket is dealt over several tasks, one for each two of its parts.
        part = F.pmod(F.xxhash64("item"), F.col("parts"))
        every = F.sequence(F.lit(0).cast("long"), F.col("parts") - 1)
        rows = rows.withColumn("side", part).withColumn("with", F.explode(every))
        rows = rows.select("bucket", "item", "n", "odd", "component", *traits, "side", F.least("side", "with").alias("i"), F.greatest("side", "with").alias("j"))
        rows = sketched(rows).select("bucket", "i", "j", "side", "item", "n", "odd", "component", "sketch")
        pairs = _close_pairs(rows, ratio, allowed, closest)
        pairs = stored(pairs if refused is None else pairs.join(refused, ["a", "b"], "left_anti"))
        more = stored(verify(pairs))
        found = not more.isEmpty()
        if found:
            # Items already point to the smallest one of their group, so only the groups that the new links join take more rounds.
            linked = stored(link_components(linked.union(more), "item", "component").toDF("item", "component"))
        if not closest:
            return linked
        # The sketches suggest pairs that verification refused again in the next round.
        failed = pairs.join(more.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")), ["a", "b"], "left_anti")
        refused = failed if refused is None else refused.union(failed)
        closest = found
