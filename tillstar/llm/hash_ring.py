"""Even shards from a consistent-hash ring with bounded loads.

Every shard owns many points on a ring of hash values, and a row belongs to the
next point clockwise from its own hash. A shard takes only its share of all
rows: what finds it full goes on clockwise to the next shard with room. Shares
differ by one row at most, and between two numbers of shards most rows stay.

Rows with the same key lie side by side on the ring and so in the same shard, or
in neighbours if the shard is full. A ring with a few thousand points is planned
from row counts for each point; rows themselves are placed by joins alone.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

POINTS = 64
CELLS = 1 << 16


def ring_owners(spark: SparkSession, shards: int, points: int = POINTS) -> tuple[list[int], list[int]]:
    """The shard of every point, clockwise, and the next point from each of the ring's cells."""
    owned = spark.range(shards).select("id", F.explode(F.sequence(F.lit(0), F.lit(points - 1))).alias("k"))
    placed = owned.select(F.pmod(F.xxhash64("id", "k"), F.lit(CELLS)).alias("cell"), F.col("id").cast("int").alias("shard"))
    at = {r["cell"]: r["shard"] for r in placed.orderBy("cell", F.desc("shard")).collect()}
    cells, point = [], 0
    for cell in range(CELLS):
        cells.append(point % len(at))
        point += cell in at
    return [at[c] for c in sorted(at)], cells


def plan_loads(counts: list[int], owners: list[int], shards: int) -> list[tuple[int, int, int, int, int]]:
    """(point, first, last, shard, slot): rows ``first`` to ``last`` of a point go to ``shard`` from ``slot`` on.

    ``counts`` has the rows that belong to each point, ``owners`` its shard.
    """
    total = sum(counts)
    room = [total // shards + (k < total % shards) for k in range(shards)]
    used = [0] * shards
    out, waiting = [], []

    def place(point: int, first: int, n: int, shard: int) -> int:
        taken = min(n, room[shard] - used[shard])
        if taken:
            out.append((point, first, first + taken - 1, shard, used[shard]))
            used[shard] += taken
        return taken

    for point, n in enumerate(counts):
        taken = place(point, 0, n, owners[point])
        if taken < n:
            waiting.append((point, taken, n - taken))
    for point, first, n in waiting:
        step = point
        while n:
            step = (step + 1) % len(owners)
            taken = place(point, first, n, owners[step])
            first, n = first + taken, n - taken
    return out


def assign_shards(rows: DataFrame, keys: list[str], order: list[str], shards: int, points: int = POINTS) -> DataFrame:
    """``rows`` with ``shard``, from 0, and ``slot``, gapless from 0 within a shard.

    ``keys`` decide a row's position on the ring, ``order`` the order of rows
    with equal positions. NULLs are values like others; repeated rows are placed
    one by one. Columns named shard or slot are replaced.
    """
    spark = rows.sparkSession
    owners, cells = ring_owners(spark, shards, points)
    rows = rows.drop("shard", "slot")
    ring = spark.createDataFrame(list(enumerate(cells)), "_cell int, _point int")
    by = ["_point", "_cell", *[F.col(f"row.`{c}`") for c in order]]
    # The table's own columns travel as one, so that none of them clashes with those added here.
    ranked = (
        rows.select(F.struct(*[F.col(f"`{c}`") for c in rows.columns]).alias("row"), F.pmod(F.xxhash64(*keys), F.lit(CELLS)).cast("int").alias("_cell"))
        .join(F.broadcast(ring), "_cell")
        .repartitionByRange(*by)
        .sortWithinPartitions(*by)
        .withColumn("_part", F.spark_partition_id())
        .withColumn("_row", F.monotonically_increasing_id().bitwiseAND((1 << 33) - 1))
        .checkpoint()
    )
    # One line for each point and partition it reaches: the partitions and points, not the rows, bound it.
    runs = ranked.groupBy("_point", "_part").agg(F.count("*").alias("n"), F.min("_row").alias("first")).orderBy("_point", "_part").collect()
    counts = [0] * len(owners)
    begins = []
    for run in runs:
        begins.append(counts[run["_point"]])
        counts[run["_point"]] += run["n"]
    loads: dict[int, list] = {}
    for point, *load in plan_loads(counts, owners, shards):
        loads.setdefault(point, []).append(load)
    plan = []
    for run, begin in zip(runs, begins, strict=True):
        for first, last, shard, slot in loads[run["_point"]]:
            low, high = max(first, begin), min(last, begin + run["n"] - 1)
            if low <= high:
                shift = run["first"] - begin
                plan.append((run["_part"], run["_point"], low + shift, high + shift, shard, slot + low - first))
    stretches = spark.createDataFrame(plan, "_part int, _point int, _low long, _high long, shard int, _slot long")
    return (
        ranked.join(F.broadcast(stretches), ["_part", "_point"])
        .where(F.col("_row").between(F.col("_low"), F.col("_high")))
        .select("row.*", "shard", (F.col("_slot") + F.col("_row") - F.col("_low")).alias("slot"))
    )
