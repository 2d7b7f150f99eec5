"""Find benchmark questions in a corpus, also where only their numbers, names or units were changed.

Texts become templates: numbers, names within a sentence, and units after a
number are replaced by a placeholder for their kind. Windows of a benchmark
item's template are looked up among the windows of every document. Where enough
of them line up, the words behind the placeholders are compared: one value of
the item must stand for one value of the document throughout, or the match is a
coincidence of form. Different values may become equal.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillstar.llm.names import unused

WINDOW = 8
LEAST_WINDOWS = 6
LEAST_LITERAL = 4
FEW_WINDOWS = 3
_SLOT = "<(name|number|unit)>"
BROADCAST_WINDOWS = 1_000_000

# Units of measure and money that may follow a number.
UNITS = "mm cm m km in ft mi mg g kg lb oz ml l s sec min h hr hours minutes days weeks years kmh mph % $ € £ usd eur dollars euros"

_BLANKS = " \t\n\x0b\f\r"


def words_of(text: Column) -> Column:
    return F.split(F.lower(F.btrim(text, F.lit(_BLANKS))), r"\s+")


def template_of(text: Column) -> Column:
    """The words of a text with placeholders; it has as many as ``words_of``."""
    units = "|".join("\\" + u if u == "$" else u for u in UNITS.split())
    t = F.btrim(text, F.lit(_BLANKS))
    t = F.regexp_replace(t, r"(?<=[\p{Ll},;] )\p{Lu}[\p{L}'-]*", "<name>")
    t = F.regexp_replace(t, r"\p{Nd}+(?:[.,:/]\p{Nd}+)*", "<number>")
    t = F.regexp_replace(F.lower(t), rf"(?<=<number>\s?)(?:{units})(?![\p{{L}}\p{{N}}])", "<unit>")
    return F.split(t, r"\s+")


def _windows(words: Column, length: int = WINDOW) -> Column:
    """(position from 1, hash) of every run of ``length`` words."""
    count = F.size(words) - (length - 1)
    starts = F.when(count > 0, F.sequence(F.lit(1), count)).otherwise(F.array().cast("array<int>"))
    return F.transform(starts, lambda k: F.struct(k.alias("at"), F.xxhash64(F.slice(words, k, length)).alias("window")))


def _wanted(items: DataFrame) -> DataFrame:
    """(item, version, window, item_at, needed, whole, length): what to look up for each item.

    Items with few windows of enough literal words are looked up by their first
    words as they are (``length`` of them) and, if their template has enough
    literal words, by its most literal window. They must then match as a ``whole``.
    """
    literal = F.size(F.filter(F.slice("words", F.col("w.at"), WINDOW), lambda x: ~x.rlike(_SLOT)))
    rows = items.select("item", F.xxhash64("item_text").alias("version"), template_of(F.col("item_text")).alias("words"), words_of(F.col("item_text")).alias("plain"))
    every = rows.select("item", "version", "words", F.explode(_windows(F.col("words"))).alias("w")).withColumn("literal", literal)
    kept = every.groupBy("item", "version").agg(F.count_if(F.col("literal") >= LEAST_LITERAL).alias("kept"), F.max(F.struct("literal", "w.at")).alias("best"))
    size = F.size("words")
    rows = rows.join(kept, ["item", "version"], "left").withColumn("kept", F.coalesce("kept", F.lit(0)))
    rows = rows.withColumn("whole", F.col("kept") < F.least(F.lit(FEW_WINDOWS), F.greatest(size - WINDOW, F.lit(1)))).where("words[0] <> ''")
    needed = F.when(F.col("whole"), 1).otherwise(F.least(F.lit(LEAST_WINDOWS), F.greatest(F.col("kept") - 1, F.lit(1))))
    loose = F.size(F.filter("words", lambda x: ~x.rlike(_SLOT))) >= LEAST_LITERAL
    by_template = (
        every.join(rows.select("item", "version", "whole", "best", needed.alias("needed"), loose.alias("loose")), ["item", "version"])
        .where((~F.col("whole") & (F.col("literal") >= LEAST_LITERAL)) | (F.col("whole") & F.col("loose") & (F.col("w.at") == F.col("best.at"))))
        .select("item", "version", "w.window", F.col("w.at").alias("item_at"), "needed", "whole", F.lit(WINDOW).alias("length"))
    )
    length = F.least(size, F.lit(WINDOW))
    as_it_is = rows.where("whole").select("item", "version", F.xxhash64(F.slice("plain", F.lit(1), length)), F.lit(1), needed, "whole", (-length).alias("length"))
    return by_template.union(as_it_is)


def find_leaks(docs: DataFrame, benchmark: DataFrame, key: str = "doc_id", text: str = "text", item: str = "item_id", item_text: str = "text") -> DataFrame:
    """(key, item, n_windows, reworded): documents and the benchmark items found in them.

    A document counts if ``LEAST_WINDOWS`` windows line up with the item's, or
    all but one of an item that has fewer; only windows with ``LEAST_LITERAL``
    words of their own are taken. An item with too few of these must occur from
    its first word to its last, with other values only if its template has
    ``WINDOW`` words and ``LEAST_LITERAL`` of its own. ``reworded`` tells whether
    any placeholder stands for another value. NULL and empty texts match nothing.
    Repeated rows are reported as often as they occur in ``docs``; repeated items once.
    """
    items = benchmark.select(F.col(item).alias("item"), F.col(item_text).alias("item_text")).where("item_text is not null").distinct()
    wanted = _wanted(items).checkpoint()
    lengths = [-row.length for row in wanted.where("length < 0").select("length").distinct().collect()]
    if wanted.count() <= BROADCAST_WINDOWS:
        wanted = F.broadcast(wanted)

    # The template is a column of its own, so that it is made once for a text and not for each of its windows.
    found = docs.select(F.xxhash64(text).alias("copy"), template_of(F.col(text)).alias("words")).select("copy", F.explode(_windows(F.col("words"))).alias("w"))
    if lengths:
        plain = docs.select(F.xxhash64(text).alias("copy"), words_of(F.col(text)).alias("words"))
        found = found.union(plain.select("copy", F.explode(F.concat(*[_windows(F.col("words"), n) for n in lengths])).alias("w")))
    runs = (
        found.select("copy", F.col("w.at").alias("at"), F.col("w.window").alias("window"))
        .join(wanted, "window")
        .groupBy("copy", "item", "version", (F.col("at") - F.col("item_at")).alias("shift"))
        .agg(F.countDistinct("at").alias("n_windows"), F.min("item_at").alias("first"), F.max("item_at").alias("last"), F.first("needed").alias("needed"), F.first("whole").alias("whole"))
        .where((F.col("n_windows") >= F.col("needed")) & (~F.col("whole") | (F.col("shift") >= 0)))
    )
    items = items.select("item", F.xxhash64("item_text").alias("version"), "item_text")
    matched = (
        docs.select(F.col(key).alias("key"), F.col(text).alias("doc_text"), F.xxhash64(text).alias("copy"))
        .join(runs, "copy")
        .join(items, ["item", "version"])
        .withColumn("first", F.when(F.col("whole"), 1).otherwise(F.col("first")))
        .withColumn("last", F.when(F.col("whole"), F.size(words_of(F.col("item_text"))) - WINDOW + 1).otherwise(F.col("last")))
    )
    length = F.col("last") - F.col("first") + WINDOW
    in_item = [F.slice(f(F.col("item_text")), F.col("first"), length) for f in (template_of, words_of)]
    in_doc = [F.slice(f(F.col("doc_text")), F.col("first") + F.col("shift"), length) for f in (template_of, words_of)]
    both = F.arrays_zip(in_item[0].alias("kind"), in_item[1].alias("a"), in_doc[1].alias("b"), F.when(F.col("whole"), in_doc[0]).otherwise(in_item[0]).alias("doc_kind"))
    slots = F.filter("both", lambda s: s["kind"].rlike(_SLOT))
    loose = (length >= WINDOW) & (F.size(F.filter("both", lambda s: ~s["kind"].rlike(_SLOT))) >= LEAST_LITERAL)
    same = F.forall("both", lambda s: s["a"].eqNullSafe(s["b"]) | (loose & s["kind"].rlike(_SLOT) & s["kind"].eqNullSafe(s["doc_kind"])))
    pairs = F.array_distinct(F.transform("slots", lambda s: F.struct(s["a"].alias("a"), s["b"].alias("b"))))
    one_value_each = F.size(F.array_distinct("pairs.a")) == F.size("pairs")
    return (
        matched.withColumn("both", both)
        .where(~F.col("whole") | same)
        .select("key", "item", "n_windows", slots.alias("slots"))
        .select("key", "item", "n_windows", pairs.alias("pairs"))
        .where(one_value_each)
        .select(F.col("key").alias(key), F.col("item").alias(item), "n_windows", F.exists("pairs", lambda p: p["a"] != p["b"]).alias("reworded"))
    )


def remove_leaks(docs: DataFrame, benchmark: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """The documents in which no benchmark item is found, with all their columns; others with the same key stay."""
    row = unused("row", docs.columns)
    keyed = docs.withColumn(row, F.struct(F.col(key).alias("id"), F.xxhash64(text).alias("copy")))
    leaks = find_leaks(keyed, benchmark, row, text).select(row).distinct()
    return keyed.join(leaks, row, "left_anti").select(*[F.col(f"`{c}`") for c in docs.columns])
