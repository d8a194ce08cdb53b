"""Drop boilerplate lines: those that occur, but for case and outer spaces, in many documents.

Each line becomes a hash of its normal form.  The documents of each hash are
counted, and the places of frequent lines return to their documents, where the
remaining lines are joined again.  Only hashes and places are shuffled before
that last step.

A line may occur in most documents.  The hashes that hold at least one part in
``HEAVY`` of all line entries are no more than ``HEAVY`` in number, so they are
sent to every task.  All others have few places each and are joined by shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm.corpus import numbered_rows
from tidemark.session import stored
from tidemark.sources.tables import read_table

DOCUMENTS = 10
LEAST_CHARS = 1
HEAVY = 10_000

SPACES = " \t\n\x0b\x0c\r"
CAPITALS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def _lines(text: Column) -> Column:
    return F.split(F.coalesce(text, F.lit("")), "\n", -1)


def _line_hash(line: Column, least_chars: int) -> Column:
    """128 bits that stand for the normal form of a line; null for lines that are too short."""
    key = F.trim(line, F.lit(SPACES))
    ascii_only = F.octet_length(key) == F.char_length(key)
    key = F.when(ascii_only, F.lower(key)).otherwise(F.translate(key, CAPITALS, CAPITALS.lower()))
    return F.when(F.char_length(key) >= least_chars, F.struct(F.xxhash64(key).alias("a"), F.xxhash64(F.lit(1), key).alias("b")))


def frequent_lines(hashes: DataFrame, documents: int) -> DataFrame:
    """(hash, n) of the hashes that occur in at least ``documents`` rows of ``hashes`` (an array in each row)."""
    each = hashes.select(F.explode(F.array_distinct("hashes")).alias("hash")).where("hash IS NOT NULL")
    return each.groupBy("hash").agg(F.count("*").alias("n")).where(F.col("n") >= documents)


def drop_frequent_lines(docs: DataFrame, documents: int = DOCUMENTS, least_chars: int = LEAST_CHARS) -> DataFrame:
    """``docs`` without the lines found in at least ``documents`` rows; adds ``n_lines`` and ``n_dropped``.

    Lines are compared without outer white space and with A-Z in lower case.
    Those of fewer than ``least_chars`` characters stay.  ``n_lines`` counts the
    lines before dropping.  A null or empty text is one empty line; a null text
    stays null.  A text that loses all its lines becomes empty.  Repeated rows and
    ids count as documents of their own.  Input columns of the two names are replaced.
    """
    docs = docs.drop("n_lines", "n_dropped")
    rows = numbered_rows(docs)
    hashed = F.transform(_lines(F.col("row.text")), lambda line: _line_hash(line, least_chars))
    hashes = stored(rows.select("key", hashed.alias("hashes")), "line-hashes")
    frequent = stored(frequent_lines(hashes, documents), "frequent-lines")
    entries = hashes.agg(F.sum(F.size("hashes"))).first()[0] or 0

    places = hashes.select("key", F.posexplode("hashes").alias("place", "hash")).where("hash IS NOT NULL")
    heavy = frequent.where(F.col("n") * HEAVY >= entries).select("hash", F.lit(True).alias("heavy"))
    marked = places.join(F.broadcast(heavy), "hash", "left")
    light = frequent.where(F.col("n") * HEAVY < entries).select("hash")
    dropped = marked.where("heavy").select("key", "place").union(
        marked.where("heavy IS NULL").join(light, "hash", "left_semi").select("key", "place")
    )
    dropped = dropped.groupBy("key").agg(F.array_sort(F.collect_list("place")).alias("dropped"))

    # Between two dropped lines stands one slice of lines that stay.
    text = F.transform(F.array(F.struct(_lines(F.col("row.text")).alias("lines"), "dropped")), _without_dropped)[0]
    kept = F.when(F.col("dropped").isNull(), F.col("row.text")).otherwise(text)
    n_lines = F.size(_lines(F.col("row.text")))
    return rows.join(dropped, "key", "left").select(
        *(kept.alias(c) if c == "text" else F.col(f"row.`{c}`").alias(c) for c in docs.columns),
        n_lines.alias("n_lines"),
        F.coalesce(F.size("dropped"), F.lit(0)).alias("n_dropped"),
    )


def _without_dropped(doc: Column) -> Column:
    """The lines of ``doc`` (lines, dropped places in order) that stay, joined."""
    borders = F.concat(F.array(F.lit(-1)), doc["dropped"], F.array(F.size(doc["lines"])))
    pairs = F.arrays_zip(F.slice(borders, 1, F.size(doc["dropped"]) + 1).alias("a"), F.slice(borders, 2, F.size(doc["dropped"]) + 1).alias("b"))
    slices = F.transform(pairs, lambda p: F.slice(doc["lines"], p["a"] + 2, p["b"] - p["a"] - 1))
    return F.array_join(F.flatten(slices), "\n")


def documents_without_frequent_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Line counts and the checksum of the remaining text of every row of ``documents``."""
    kept = drop_frequent_lines(read_table(spark, folder, "documents").select("doc_id", "text"))
    checksum = F.sha2(F.coalesce(F.col("text"), F.lit("")).cast("binary"), 256)
    return kept.select("doc_id", F.col("n_lines").cast("long"), F.col("n_dropped").cast("long"), checksum.alias("kept_sha256"))
