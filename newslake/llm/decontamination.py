"""Benchmark passages in documents, found by SimHash fingerprints of item-sized windows.

Everything is a DataFrame expression. A near copy of an item holds one of its rarest shingles, and each
run of those places windows in the document: of the item's size, and of the least and greatest size that a
copy can have. Windows and items are joined by their fingerprints: two that differ in at most RADIUS bits
differ in at most NEAR_BITS within one of BLOCKS blocks, so a join on each block's near values misses none.
The weighted similarity of their shingles is then that of the most similar span of words in and around
the window.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from newslake.session import stored

SHINGLE_WORDS = 5
#: Fingerprints of 64 bits in 4 blocks of 16 bits.
RADIUS = 15
BLOCKS = 4
BLOCK_BITS = 16
NEAR_BITS = RADIUS // BLOCKS
#: Shingles of the benchmark that are sent to every executor at once; more take a pass over the documents each.
BROADCAST_SHINGLES = 2_000_000
#: Items whose near block values (about 0.4 MB an item) are sent to every executor; those of more are shuffled.
BROADCAST_ITEMS = 500

_FINGERPRINT = """
aggregate(sequence(0, 63), 0L, (print, bit) -> print | shiftleft(
    CAST(2 * aggregate(hashes, 0, (n, h) -> n + CAST(shiftright(h, bit) & 1L AS INT)) > size(hashes) AS BIGINT), bit))
"""


def text_words(text: Column) -> Column:
    """Lower-cased runs of letters and digits; none for a null text."""
    return F.regexp_extract_all(F.lower(F.coalesce(text, F.lit(""))), F.lit(r"[\p{L}\p{N}]+"), F.lit(0))


def shingle_at(words: Column, at: Column) -> Column:
    return F.xxhash64(*(F.get(words, at + i) for i in range(SHINGLE_WORDS)))


def with_fingerprint(texts: DataFrame, words: Column) -> DataFrame:
    """Adds the SimHash ``print`` of an array of words: each bit is that of most words' hashes."""
    hashed = texts.withColumn("hashes", F.transform(words, lambda w: F.xxhash64(w)))
    return hashed.withColumn("print", F.expr(_FINGERPRINT)).drop("hashes")


def with_blocks(prints: DataFrame, near_bits: int = 0) -> DataFrame:
    """A row for each block of ``print`` and value within ``near_bits`` of its bits; ``block`` holds number and value."""
    places = F.explode(F.sequence(F.lit(0), F.lit(BLOCKS - 1)))
    changes = F.explode(F.expr(f"filter(sequence(0, {(1 << BLOCK_BITS) - 1}), m -> bit_count(m) <= {near_bits})"))
    found = prints.withColumn("place", places)
    found = found.withColumn("change", changes) if near_bits else found.withColumn("change", F.lit(0))
    value = F.expr(f"(shiftright(print, {BLOCK_BITS} * place) & {(1 << BLOCK_BITS) - 1}L) ^ change")
    return found.withColumn("block", (value * BLOCKS + F.col("place"))).drop("place", "change")


#: From each place where a run of shared shingles starts, adds a place at a time and keeps the most similar span.
#: A shingle that occurs twice in a span counts once.
_BEST_SPAN = f"""
array_max(transform(
    filter(marks, (m, i) -> m.weight > 0 AND (i = 0 OR get(marks, i - 1).weight = 0)),
    first -> aggregate(
        slice(marks, first.at + 1, size(marks)),
        named_struct('similarity', 0D, 'start', -first.at, 'n_words', 0, 'shared', 0D, 'extra', 0D),
        (span, m) -> CASE
            WHEN m.before >= first.at THEN span
            WHEN m.weight = 0 THEN named_struct('similarity', span.similarity, 'start', span.start,
                'n_words', span.n_words, 'shared', span.shared, 'extra', span.extra + item_weight / size(item_shingles))
            WHEN (span.shared + m.weight) / (item_weight + span.extra) > span.similarity THEN named_struct(
                'similarity', (span.shared + m.weight) / (item_weight + span.extra), 'start', span.start,
                'n_words', m.at - first.at + {SHINGLE_WORDS}, 'shared', span.shared + m.weight, 'extra', span.extra)
            ELSE named_struct('similarity', span.similarity, 'start', span.start,
                'n_words', span.n_words, 'shared', span.shared + m.weight, 'extra', span.extra)
        END)))
"""


def with_best_span(pairs: DataFrame) -> DataFrame:
    """Adds ``span`` (similarity, start, n_words, ...), the span of ``words`` most similar to ``item_shingles``.

    ``start`` is negated, so that of equally similar spans the first is the largest.
    """
    last = F.greatest(F.size("words") - SHINGLE_WORDS, F.lit(0))
    placed = F.transform(F.sequence(F.lit(0), last), lambda i: F.struct(shingle_at(F.col("words"), i).alias("shingle"), i.alias("at")))
    pairs = pairs.withColumn("sorted", F.array_sort(placed)).withColumn("item_keys", F.col("item_shingles.shingle"))
    marks = F.expr("""array_sort(transform(sorted, (s, i) -> named_struct(
        'at', s.at,
        'before', IF(i > 0 AND get(sorted, i - 1).shingle = s.shingle, get(sorted, i - 1).at, -1),
        'weight', coalesce(get(item_shingles, CAST(array_position(item_keys, s.shingle) AS INT) - 1).weight, 0D))))""")
    total = F.aggregate("item_shingles", F.lit(0.0), lambda sum_, row: sum_ + row["weight"])
    pairs = pairs.withColumn("marks", marks).withColumn("item_weight", total)
    return pairs.withColumn("span", F.expr(_BEST_SPAN)).drop("sorted", "item_keys", "marks", "item_weight")


def item_places(items: DataFrame) -> DataFrame:
    """(item, item_text, size, item_at, shingle, word_before) of each shingle of the items."""
    last = F.greatest(F.size("words") - SHINGLE_WORDS, F.lit(0))
    return items.select("item", "item_text", "words", F.explode(F.sequence(F.lit(0), last)).alias("item_at")).select(
        "item", "item_text", F.size("words").alias("size"), "item_at", shingle_at(F.col("words"), F.col("item_at")).alias("shingle"),
        F.when(F.col("item_at") > 0, F.get("words", F.col("item_at") - 1)).alias("word_before"),
    )


def rarest_places(places: DataFrame, weights: DataFrame, threshold: float) -> DataFrame:
    """(shingle, item_at, size, before): the items' rarest shingles, of which every near copy holds one.

    They make up just over the share of an item's weight that a near copy may lack. ``before`` is the
    word before the shingle if the shingle that starts there is chosen too.
    """
    text = ("item", "item_text")
    firsts = places.groupBy(*text, "shingle").agg(F.min("item_at").alias("first_at")).join(weights, "shingle")
    by_rarity = Window.partitionBy(*text).orderBy(F.desc("weight"), "first_at")
    earlier = F.coalesce(F.sum("weight").over(by_rarity.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    ranked = firsts.withColumns({"earlier": earlier, "whole": F.sum("weight").over(Window.partitionBy(*text))})
    # The small addition keeps rounding from leaving out the shingle that tips the balance.
    chosen = ranked.where(F.col("earlier") <= (1 - threshold + 1e-9) * F.col("whole")).select(*text, "shingle")
    kept = places.join(chosen, [*text, "shingle"], "left_semi")
    follows = F.lag("item_at").over(Window.partitionBy(*text).orderBy("item_at")) == F.col("item_at") - 1
    return kept.select("shingle", "item_at", "size", F.when(follows, F.col("word_before")).alias("before")).distinct()


def _windows(docs: DataFrame, anchors: DataFrame, threshold: float) -> DataFrame:
    """Where the documents may hold copies of items, one place for each run of an item's rarest shingles.

    Columns: id, size of the item, ``start`` of an item-sized window, ``run`` where the shared run starts,
    and the ``words`` from ``first`` on: those of the window and as many on either side as a copy can be
    longer than its item.

    The word arrays stay within one generated loop from the scan to the slice. A join that shuffled
    the shingles would copy a document's words for each of them.
    """
    last = F.greatest(F.size("words") - SHINGLE_WORDS, F.lit(0))
    spots = docs.select("id", "words", F.explode_outer(F.when(F.size("words") > 0, F.sequence(F.lit(0), last))).alias("at"))
    spots = spots.withColumn("shingle", shingle_at(F.col("words"), F.col("at")))
    # Of a run of shared words only the first shingle counts: the word before it differs.
    starts = (F.col("at") == 0) | F.col("before").isNull() | (F.get("words", F.col("at") - 1) != F.col("before"))
    runs = spots.join(anchors, (spots.shingle == anchors.shingle) & F.col("at").isNotNull() & starts)
    start = F.greatest(F.least(F.col("at") - F.col("item_at"), F.size("words") - F.col("size")), F.lit(0))
    margin = F.ceil(F.col("size") * (1 / threshold - 1)).cast("int")
    runs = runs.select("id", "size", "words", F.col("at").alias("run"), start.alias("start"), margin.alias("margin"))
    first = F.greatest(F.col("start") - F.col("margin"), F.lit(0))
    around = F.slice("words", first + 1, F.col("start") - first + F.col("size") + F.col("margin"))
    return runs.select("id", "size", "start", "run", first.alias("first"), around.alias("words"))


def window_prints(windows: DataFrame, threshold: float) -> DataFrame:
    """The fingerprints of each place's windows: item-sized, longest from the same start, shortest from the run's start."""

    def window(start: str, share: float) -> Column:
        length = F.ceil(F.col("size") * share).cast("int")
        at = F.greatest(F.least(F.col(start) - F.col("first"), F.size("words") - length), F.lit(0))
        return F.slice("words", at + 1, length)

    cut = F.array(window("start", 1), window("start", 1 / threshold), window("run", threshold))
    return with_fingerprint(windows.withColumn("window", F.explode(F.array_distinct(cut))), F.col("window")).drop("window")


def find_leaks(
    documents: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text",
    item_col: str = "item_id", item_text_col: str = "text", threshold: float = 0.8,
) -> DataFrame:
    """One row for each document and benchmark item of which it holds a near copy.

    Columns: the document's id, the item's id, ``similarity`` (that of the most similar span of
    words), ``start_word`` and ``n_words`` of that span. The similarity is the weight of the shared
    five-word shingles over that of all. An item's shingle weighs less the more items have it, and a
    foreign one as much as the item's do on average, so that listing an item twice changes nothing.

    Documents without a near copy, and null and empty texts, give no row. A text of fewer than five
    words is one shingle, so a short item is found where it is a document's whole text, and not in
    prose that happens to hold its words. Items and documents whose ids repeat
    are treated as one with several texts; null ids are left out; extra columns are ignored.
    """
    items = benchmark.select(F.col(item_col).alias("item"), text_words(F.col(item_text_col)).alias("words")).where(
        (F.size("words") > 0) & F.col("item").isNotNull()
    )
    # Texts that share an item id are told apart by their hash.
    items = items.withColumn("item_text", F.xxhash64("words"))
    places = item_places(items)
    weights = places.groupBy("shingle").agg((1 / F.countDistinct("item")).alias("weight"))
    anchors = stored(rarest_places(places, weights, threshold))
    passes = anchors.count() // BROADCAST_SHINGLES + 1
    docs = documents.select(F.col(id_col).alias("id"), text_words(F.col(text_col)).alias("words")).where("id is not null")
    parts = [anchors.where(F.pmod("shingle", F.lit(passes)) == n) for n in range(passes)] if passes > 1 else [anchors]
    found = [_windows(docs, F.broadcast(part), threshold) for part in parts]
    windows = stored(reduce(DataFrame.union, found).distinct())

    own = with_fingerprint(items.withColumn("size", F.size("words")), F.col("words")).drop("words")
    known = with_blocks(own, NEAR_BITS).withColumnRenamed("print", "item_print")
    known = known.hint("broadcast" if items.count() <= BROADCAST_ITEMS else "merge")
    near = with_blocks(window_prints(windows, threshold)).join(known, ["size", "block"]).where(
        F.bit_count(F.col("print").bitwiseXOR(F.col("item_print"))) <= RADIUS
    )
    weighed = places.select("item", "item_text", "shingle").distinct().join(weights, "shingle")
    weighed = weighed.groupBy("item", "item_text").agg(F.collect_list(F.struct("shingle", "weight")).alias("item_shingles"))
    pairs = near.dropDuplicates(["id", "first", "words", "item", "item_text"]).join(weighed, ["item", "item_text"])
    length = F.least("span.n_words", F.size("words")).alias("n_words")
    best = with_best_span(pairs).groupBy("id", "item").agg(
        F.max(F.struct("span.similarity", (F.col("span.start") - F.col("first")).alias("start"), length)).alias("best")
    )
    # A filter before the grouping would be moved below the columns it reads and work them out again for each shingle.
    best = best.where(F.col("best.similarity") >= threshold)
    return best.select(
        F.col("id").alias(id_col),
        F.col("item").alias(item_col),
        "best.similarity",
        (-F.col("best.start")).cast("long").alias("start_word"),
        F.col("best.n_words").cast("long").alias("n_words"),
    )


def leaked_items(spark: SparkSession, folder: str) -> DataFrame:
    """Near copies of benchmark items in all documents."""
    return find_leaks(*(spark.read.parquet(f"{folder}/{t}.parquet") for t in ("documents", "benchmark")))
