"""Find benchmark passages in training documents, substituted words included: spaced seeds and a count.

A document is contaminated when a window of ``WINDOW`` aligned words (or a whole
shorter item) agrees with the benchmark in at least ``AGREE`` of them.  Seeds are
hashes of four words at fixed distances; the words between them are ignored, so
that replaced ones do no harm there.  The masks for each window length are chosen
so that every way to replace the allowed words leaves one seed in common.  Each
common seed fixes an alignment of the two texts, whose words are then compared
one by one.  So no passage within the threshold is missed.

Words are runs of letters and digits, in lower case.  An item of fewer than
``EXACT_BELOW`` words is too short to tell with replaced words and must occur
exactly, as a whole.  An item of one common word is thus found in every document
that has the word.  Long texts are searched whole; an empty table on either side
gives no rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm.corpus import numbered_rows, without_rows
from tidemark.session import stored
from tidemark.sources.tables import read_table

# Masks over neighbouring words for windows of so many words; words at 0 are ignored.
MASKS = {
    8: ("11011", "11000011", "10100101"),
    9: ("10111", "10100101"),
    10: ("10111", "1000001011"),
    11: ("10111",),
    12: ("10111", "100100101"),
    13: ("10111", "100000001011"),
    14: ("101000101",),
    15: ("100111",),
    16: ("10111", "100000011001"),
}
EXACT_BELOW = 8
WINDOW = 16
AGREE = 0.75
# Up to this many seeds the benchmark is sent to every executor (28 bytes each); beyond it both sides are shuffled.
BROADCAST_SEEDS = 2_000_000


def _words() -> Column:
    return F.filter(F.split(F.lower(F.coalesce("text", F.lit(""))), r"[^\p{L}\p{N}]+"), lambda w: w != "")


def _masks(lengths: set[int]) -> dict[str, list[int]]:
    """The masks that items of these lengths need, each with the lengths that use it; ``WINDOW`` stands for longer ones."""
    uses = {}
    for n in sorted(lengths - {0}):
        for mask in ("1" * n,) if n < EXACT_BELOW else MASKS[n]:
            uses.setdefault(mask, []).append(n)
    return uses


def _seeds(texts: DataFrame, ident: str, masks: dict[str, list[int]], items: bool = False) -> DataFrame:
    """(ident, n, at, seed) for every mask and place where it fits; ``n`` counts the words, ``at`` from 0.

    With ``items`` each text has the seeds of its own masks only.
    """
    span = max(map(len, masks), default=1)
    words = texts.select(ident, F.transform(_words(), lambda w: F.xxhash64(w)).alias("words"))
    shifted = F.arrays_zip(*(F.slice("words", k + 1, F.size("words")).alias(f"w{k}") for k in range(span)))
    windows = words.select(ident, F.size("words").alias("n"), F.posexplode(shifted).alias("at", "window"))
    hashes = [F.lit(None).cast("long")]
    for mask, lengths in masks.items():
        used = (F.col(f"window.w{k}") for k, one in enumerate(mask) if one == "1")
        fits = F.col(f"window.w{len(mask) - 1}").isNotNull()
        if items:
            fits = fits & F.least("n", F.lit(WINDOW)).isin(lengths)
        hashes.append(F.when(fits, F.xxhash64(F.lit(int(mask, 2)), *used)))
    return windows.select(ident, "n", "at", F.explode(F.array(*hashes)).alias("seed")).where("seed IS NOT NULL")


def contaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """(doc_id, item_id, agreeing): benchmark items found in documents, with the best window's equal words.

    Rows without an id, on either side, are left out; so are null and empty
    texts, which hold no passage.  Rows that share an id are searched one by one
    and reported once.
    """
    docs = docs.select("doc_id", "text").where("doc_id IS NOT NULL")
    benchmark = benchmark.select("item_id", "text").where("item_id IS NOT NULL").distinct()
    lengths = benchmark.select(F.least(F.size(_words()), F.lit(WINDOW)).alias("n")).distinct()
    masks = _masks({row["n"] for row in lengths.collect()})  # at most WINDOW + 1 rows
    seeds = _seeds(benchmark, "item_id", masks, items=True).withColumnRenamed("at", "item_at").distinct()
    if seeds.count() <= BROADCAST_SEEDS:
        seeds = F.broadcast(seeds)
    hits = _seeds(docs, "doc_id", masks).drop("n").join(seeds, "seed")
    shift = F.col("at") - F.col("item_at")
    # One exact copy of a short item is enough; longer ones are compared at every place that a seed gives.
    place = F.when(F.col("n") >= EXACT_BELOW, shift)
    aligned = hits.groupBy("doc_id", "item_id", place.alias("place")).agg(F.min(shift).alias("shift")).drop("place")
    aligned = stored(aligned, "decontamination")  # few enough, as a rule, for Spark to leave the texts where they are

    items = benchmark.select("item_id", _words().alias("item_words"))
    first = F.greatest(-F.col("shift"), F.lit(0))
    length = F.least(F.size("item_words"), F.size("words") - F.col("shift")) - first
    equal = F.zip_with(
        F.slice("item_words", first + 1, length),
        F.slice("words", first + F.col("shift") + 1, length),
        lambda a, b: (a == b).cast("int"),
    )
    window = F.least(F.lit(WINDOW), F.size("item_words"))
    best = F.expr(
        "array_max(transform(sequence(1, size(equal) - window + 1), i -> aggregate(slice(equal, i, window), 0, (s, x) -> s + x)))"
    )
    return (
        aligned.join(items, "item_id")
        .join(docs, "doc_id")
        .withColumn("words", F.explode(F.array(_words())))  # one row each; so the words are made once, not for every use
        .where(length >= window)
        .select("doc_id", "item_id", equal.alias("equal"), window.alias("window"))
        .select("doc_id", "item_id", best.alias("agreeing"), "window")
        .where(F.col("agreeing") >= F.col("window") * F.when(F.col("window") < EXACT_BELOW, 1.0).otherwise(AGREE))
        .groupBy("doc_id", "item_id")
        .agg(F.max("agreeing").alias("agreeing"))
    )


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Passages of ``benchmark`` in the whole ``documents`` table."""
    return contaminated(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))


def without_benchmark(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """``docs`` without the rows that hold a benchmark passage."""
    rows = numbered_rows(docs)

    def leaks() -> DataFrame:
        found = contaminated(rows.select(F.col("key").alias("doc_id"), "row.text"), read_table(spark, folder, "benchmark"))
        return found.select(F.col("doc_id").alias("key"))

    return without_rows(rows, leaks)
