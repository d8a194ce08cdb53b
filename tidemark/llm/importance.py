"""Draw the documents that resemble a target collection most: importance resampling on hashed words.

Each run of one or more neighbouring words falls into one of a fixed number of
buckets.  A bucket that is more frequent in the target than in the corpus
gains, a rarer one loses, and a document's weight is the mean gain of its runs.
Seeded Gumbel noise on the weights turns "take the highest scores" into a draw
without replacement whose odds follow the weights.

Texts are handled as UTF-8 bytes: one table lower-cases A-Z and blanks every
other ASCII byte that is no letter or digit, so that a plain split yields the words.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Callable, Iterable, Iterator
from math import log
from zlib import crc32

import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark.session import stored
from tidemark.sources.tables import read_table

BUCKETS = 10_000
LONGEST_RUN = 1  # words
SHARE = 10  # percent of the eligible documents that are drawn
LEAST_WORDS = 20
SEED = "2024"

WORD_BYTES = bytes(b + 32 if 65 <= b <= 90 else b if b > 127 or chr(b).isalnum() else 32 for b in range(256))
ROW_BITS = 33  # monotonically_increasing_id keeps the row number inside a partition in its low 33 bits


def bucket_counts(text: bytes | None, longest: int, buckets: int) -> Counter:
    """How often each bucket occurs among the runs of 1 to ``longest`` words of a text."""
    words = (text or b"").translate(WORD_BYTES).split()
    codes = list(map(crc32, words))
    found = Counter(codes)
    for n in range(1, longest):  # the checksum of a run goes on from that of the run without its last word
        codes = [crc32(b" " + word, code) for word, code in zip(words[n:], codes)]
        found.update(codes)
    counts = Counter()
    for code, n in found.items():
        counts[code % buckets] += n
    return counts


def corpus_counts(texts: DataFrame, longest: int, buckets: int) -> dict[int, int]:
    """Occurrences of each bucket over the whole column ``text``; at most ``buckets`` numbers reach the driver."""

    def count(frames: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = Counter()
        for frame in frames:
            for text in frame["text"]:
                total.update(bucket_counts(text, longest, buckets))
        yield pd.DataFrame({"bucket": list(total.keys()), "n": list(total.values())}, dtype="int64")

    parts = texts.select(F.col("text").cast("binary")).mapInPandas(count, "bucket long, n long")
    return dict(map(tuple, parts.groupBy("bucket").agg(F.sum("n")).collect()))


def bucket_gains(corpus: dict[int, int], target: dict[int, int], buckets: int) -> list[int]:
    """Thousandths of the log ratio between target and corpus frequency of each bucket, one added to every count."""
    s, t = float(sum(corpus.values()) + buckets), float(sum(target.values()) + buckets)
    return [int(1000 * log((target.get(b, 0) + 1) * s / ((corpus.get(b, 0) + 1) * t)) // 1) for b in range(buckets)]


def _weigh(gains: list[int], longest: int) -> Callable:
    @F.pandas_udf("n_features long, weight long")
    def weigh(texts: pd.Series) -> pd.DataFrame:
        rows = []
        for text in texts:
            counts = bucket_counts(text, longest, len(gains))
            n = counts.total()
            rows.append((n, sum(gains[b] * k for b, k in counts.items()) // n if n else 0))
        return pd.DataFrame(rows, columns=["n_features", "weight"], dtype="int64")

    return weigh


def weigh_documents(docs: DataFrame, target: DataFrame, longest: int = LONGEST_RUN, buckets: int = BUCKETS) -> DataFrame:
    """``docs`` with ``n_features`` (word runs of the text) and ``weight`` (their mean gain, rounded down).

    Both tables have a column ``text``; a null text has no words and weight 0.
    The gains come from all texts of both tables.  If one is empty, its buckets
    count as equally frequent.  Input columns of the two new names are replaced.
    """
    gains = bucket_gains(corpus_counts(docs, longest, buckets), corpus_counts(target, longest, buckets), buckets)
    docs = docs.drop("n_features", "weight")
    weighed = docs.withColumn("weight", _weigh(gains, longest)(F.col("text").cast("binary")))
    return weighed.withColumns({"n_features": F.col("weight.n_features"), "weight": F.col("weight.weight")})


def draw_share(weighed: DataFrame, eligible, share: int = SHARE, seed: str = SEED) -> DataFrame:
    """``weighed`` (doc_id, weight and more) with ``score`` and, for the drawn rows, ``rank`` from 1.

    The best ``share`` percent of the rows for which ``eligible`` holds are drawn,
    ties to the smaller doc_id.  The noise depends on seed and doc_id alone; rows
    without an id share theirs.  The order is made by one range shuffle, so that no
    task sees more than its range.  Input columns of the two new names are replaced.
    """
    code = F.conv(F.substring(F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit(""))), 256), 1, 8), 16, 10)
    noise = F.floor(-1000 * F.log(-F.log((code.cast("double") + 0.5) / 2.0**32)))
    scored = weighed.drop("score", "rank").withColumns({"score": F.col("weight") + noise, "rank": F.coalesce(eligible, F.lit(False))})
    order = [F.col("rank").desc(), F.col("score").desc(), F.col("doc_id").asc_nulls_last()]
    in_order = scored.repartitionByRange(*order).sortWithinPartitions(*order)
    rows = stored(in_order.select(F.struct("*").alias("row"), F.monotonically_increasing_id().alias("place")), "importance")

    part = F.shiftright("place", ROW_BITS)
    sizes = rows.groupBy(part.alias("part")).agg(F.count("*").alias("n"), F.count_if("row.rank").alias("eligible"))
    # One row for each partition of the range shuffle.
    before = F.sum("n").over(Window.orderBy("part")) - F.col("n")
    drawn = F.floor(F.sum("eligible").over(Window.partitionBy()) * share / 100)
    sizes = F.broadcast(sizes.select("part", before.alias("before"), drawn.alias("drawn")))
    rank = F.col("before") + F.col("place").bitwiseAND(2**ROW_BITS - 1) + 1
    ranked = rows.join(sizes, part == F.col("part")).withColumn("rank", F.when(rank <= F.col("drawn"), rank))
    return ranked.select(*(F.col(f"row.`{c}`") for c in in_order.columns if c != "rank"), "rank")


def resampled_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Weight, score and rank of every row of ``documents``, drawn towards the texts of ``benchmark``."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    weighed = weigh_documents(docs, read_table(spark, folder, "benchmark"))
    ranked = draw_share(weighed.drop("text"), F.col("n_features") >= LEAST_WORDS)
    return ranked.select("doc_id", "n_features", "weight", "score", "rank")
