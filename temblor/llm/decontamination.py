"""Finding passages of a benchmark in documents by winnowing.

A window is ten words of a benchmark item in a row, or the whole item if it is shorter. From every
text, the hashes of its runs of four words are taken, and of each seven neighbouring ones the
smallest is kept. Ten words that a document shares with an item hold seven such runs, the same in
both, so both keep the same one: joining what was kept misses no shared window. A hit is then
extended to the windows of its document, which are compared with the items' as text, so a hash that
two texts share by chance counts for nothing. Items that are shorter than a window are found the
same way with runs and neighbourhoods that are shorter too.

Words are runs of letters and digits, every character beyond ASCII being one; A-Z are taken as a-z.
Null and empty texts have no words and are never hit. Empty tables work. Documents with equal ids
are told apart by their texts, and equal rows all get the same result. Items with a null id count
as windows, but not as items.

Everything is a DataFrame expression. Benchmarks are small, so their windows are broadcast if they
are at most ``MOST_BROADCAST``; beyond that, both sides are shuffled, and adaptive execution splits
the rows of a passage that very many documents share.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from temblor.llm.staging import broadcast_if_small, staged

GAP = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
WINDOW_WORDS = 10
MOST_RUN_WORDS = 4
MOST_BROADCAST = 200_000


def words(text: Column) -> Column:
    """The words of a text as an array, A-Z as a-z; none for a null text."""
    ascii_only = F.octet_length(text) == F.length(text)
    small = F.when(ascii_only, F.lower(text)).otherwise(F.translate(text, UPPER, LOWER))
    return F.array_remove(F.split(F.coalesce(small, F.lit("")), GAP), "")


def _once(df: DataFrame, value: Column, name: str) -> DataFrame:
    """Add a column that is computed once, however often later expressions use it."""
    return df.select("*", F.explode(F.array(value)).alias(name))


def _places(count: Column) -> Column:
    """1, 2, ... up to ``count``; nothing if that is below one."""
    return F.when(count > 0, F.sequence(F.lit(1), count)).otherwise(F.array().cast("array<int>"))


def _neighbours(array: str, apart: int, join) -> Column:
    """Join each element of an array column with the one that many places behind it."""
    count = F.greatest(F.size(array) - apart, F.lit(0))
    return F.zip_with(F.slice(array, F.lit(1), count), F.slice(array, F.lit(1 + apart), count), join)


def add_fingerprints(texts: DataFrame, length: int, name: str) -> DataFrame:
    """Add the hashes that any ``length`` words of ``_words`` in a row share with their copies.

    Runs of words, and the smallest hash among neighbouring runs, both grow by joining the array
    with itself, so a word costs a few steps however long the windows are.
    """
    kept = texts.columns
    df = _once(texts, F.transform("_words", lambda w: F.xxhash64(w)), "_h")
    run = 1
    while 2 * run <= min(length, MOST_RUN_WORDS):
        places = run  # Shifted by its place, a word counts differently in each.
        df = _once(df, _neighbours("_h", run, lambda a, b: F.shiftleft(a, places).bitwiseXOR(b)),
                   "_next").select(*kept, F.col("_next").alias("_h"))
        run *= 2
    near, reach = length - run + 1, 1
    while reach < near:
        step = min(reach, near - reach)
        df = _once(df, _neighbours("_h", step, lambda a, b: F.least(a, b)),
                   "_next").select(*kept, F.col("_next").alias("_h"))
        reach += step
    return df.select(*kept, F.array_distinct("_h").alias(name))


def benchmark_windows(items: DataFrame) -> DataFrame:
    """``length, window, items``: every distinct window and the ids of the items that hold it.

    ``items`` has ``item, text``.
    """
    split = _once(items, words(F.col("text")), "_words").where(F.size("_words") > 0)
    length = F.least(F.size("_words"), F.lit(WINDOW_WORDS))
    windows = F.transform(_places(F.size("_words") - length + 1),
                          lambda i: F.array_join(F.slice("_words", i, length), " "))
    return (split.select("item", length.alias("length"), F.explode(windows).alias("window"))
            .groupBy("length", "window").agg(F.collect_set("item").alias("items")))


def _hits(docs: DataFrame, prints: DataFrame, windows: DataFrame, length: int) -> DataFrame:
    """``key, hash, start, end, items``: where windows of one length occur in the documents.

    ``docs`` has ``key, hash, text``, and ``prints`` has ``key, hash`` and the fingerprints.
    """
    windows = windows.where(F.col("length") == length).select("window", "items")
    known = add_fingerprints(windows.select(F.split("window", " ").alias("_words")), length, "p")
    known = known.select(F.explode("p").alias("print")).distinct()
    found = prints.select("key", "hash", F.explode(f"prints_{length}").alias("print")).join(
        broadcast_if_small(known, MOST_BROADCAST), "print")
    found = found.select(F.col("key").alias("_key"), F.col("hash").alias("_hash")).distinct()
    # Documents go through a shuffle at every size, so that its cost grows evenly with them.
    hit = docs.hint("merge").join(found, F.col("key").eqNullSafe(F.col("_key"))
                                  & (F.col("hash") == F.col("_hash")))
    hit = _once(hit, words(F.col("text")), "_words")
    around = hit.select("key", "hash", F.inline(F.transform(
        _places(F.size("_words") - length + 1), lambda i: F.struct(
            i.alias("start"), F.array_join(F.slice("_words", i, F.lit(length)), " ")
            .alias("window")))))
    return around.join(broadcast_if_small(windows, MOST_BROADCAST), "window").select(
        "key", "hash", "start", (F.col("start") + length).alias("end"), "items")


def _covered(spans: Column) -> Column:
    """How many places a sorted array of half-open spans covers."""
    start = F.struct(F.lit(0).cast("long").alias("n"), F.lit(0).alias("end"))
    return F.aggregate(spans, start, lambda seen, s: F.struct(
        (seen["n"] + F.greatest(s["end"] - F.greatest(s["start"], seen["end"]), F.lit(0)))
        .alias("n"), F.greatest(seen["end"], s["end"]).alias("end")), lambda seen: seen["n"])


def find_benchmark(docs: DataFrame, items: DataFrame, id_col: str = "doc_id",
                   text_col: str = "text", item_col: str = "item_id",
                   item_text_col: str = "text") -> DataFrame:
    """``id, n_words, n_hit, items`` of every document: its words, those inside a benchmark window,
    and the sorted ids of the items whose windows it holds."""
    docs = docs.select(F.col(id_col).alias("key"), F.xxhash64(text_col).alias("hash"),
                       F.col(text_col).alias("text"))
    windows = staged(benchmark_windows(items.select(
        F.col(item_col).alias("item"), F.col(item_text_col).alias("text"))), "benchmark-windows")
    # Usually there is one length: that of items with a whole window.
    lengths = sorted(row.length for row in windows.select("length").distinct().collect())
    prints = _once(docs, words(F.col("text")), "_words")
    for length in lengths:
        prints = add_fingerprints(prints, length, f"prints_{length}")
    prints = staged(prints.withColumn("n_words", F.size("_words").cast("long"))
                    .drop("text", "_words"), "fingerprints")
    hits = None
    for length in lengths:
        found = _hits(docs, prints, windows, length)
        hits = found if hits is None else hits.union(found)
    sizes = prints.select("key", "hash", "n_words")
    if hits is None:
        none = F.array().cast(windows.schema["items"].dataType)
        return sizes.select(F.col("key").alias("id"), "n_words",
                            F.lit(0).cast("long").alias("n_hit"), none.alias("items"))
    spans = F.array_sort(F.collect_set(F.struct("start", "end")))
    found = hits.groupBy(F.col("key").alias("_key"), F.col("hash").alias("_hash")).agg(
        spans.alias("_spans"), F.array_sort(F.array_distinct(F.flatten(F.collect_set("items"))))
        .alias("_items"))
    found = found.select("_key", "_hash", _covered(F.col("_spans")).alias("_hit"), "_items")
    out = sizes.join(found, F.col("key").eqNullSafe(F.col("_key"))
                     & (F.col("hash") == F.col("_hash")), "left")
    return out.select(F.col("key").alias("id"), "n_words",
                      F.coalesce("_hit", F.lit(0)).cast("long").alias("n_hit"),
                      F.coalesce("_items", F.array().cast(windows.schema["items"].dataType))
                      .alias("items"))
