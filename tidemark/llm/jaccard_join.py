"""Near-duplicate documents: a size-aware heavy-light join on word n-gram sets.

Two documents link when the Jaccard similarity of their sets of distinct word
5-grams reaches 0.75.  The join never compares all pairs:

1. Documents with equal sets become one *set*; copies cost nothing further.
2. Two passes leave out the sets that cannot have a partner.  The first looks at
   the ``FIRST`` smallest gram hashes of each set, of which similar sets share one.
   The second looks at a sketch: the 64 smallest hashes, or the whole set up to 96
   grams.  Similar sets share at least ``MIN_SHARED`` of these.  Both hold exactly
   for small sets and fail with a chance below 1e-12 for larger ones, which is the
   order of a hash collision.
3. The grams of the remaining sets are counted and ordered from rare to common.
   Similar sets share a gram among the rarest quarter, so passages that many
   documents repeat are not used to find candidates.
4. *Small* sets enumerate all 2-subsets of their rarest grams, *large* sets
   post single grams to inverted lists that are then scanned.  The size at
   which one gives way to the other minimises the counted cost of both.
5. In each list, members are first compared with one set only: the list's first,
   then one of its largest linked group.  That joins the groups of copies.  Then
   members that are still in different components are compared with each other, so
   no link is lost and no large group is expanded into all its pairs.  A bitmap
   of gram parities bounds the difference of two sets and rules most of these out
   inside the join.  Sets that share a long passage meet in many lists; lists with
   the same members count as one, and a pair is made only in the first long list
   that has both.  Every link rests on an exact count of shared grams.

Words are runs of non-whitespace bytes after lower-casing A-Z.  A shorter text
counts as one gram; a text without words (or null) links with nothing.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm.corpus import (
    RangeHash,
    lower_ascii,
    map_text_chunks,
    mix64,
    numbered_rows,
    rolling,
    text_bytes,
    without_rows,
    word_ranges,
)
from tidemark.operators.components import connected_components
from tidemark.session import shared_dir, stored
from tidemark.sources.tables import read_table

WORDS = 5
SKETCH = 64
WHOLE = 96  # sets up to this size are kept whole in the sketch
EXACT = 72  # partners of sets up to this size are whole, too: 72 / 0.75 = 96
LARGEST_SMALL = 1000  # sets beyond this size never enumerate subsets
PARITY_BITS = 512
FIRST = 20  # 0.25 ** 20 < 1e-12; sets of fewer than 80 grams need only a quarter of them
MIN_SHARED = 21  # P(Binomial(64, 0.75) < 21) < 1e-12
SHORT_LIST = 16  # lists up to this length may repeat a pair: they make 16 rows a posting at most

FITS = "4 * least({0}, {1}) >= 3 * greatest({0}, {1})"  # sizes that similar sets can have
SET_SCHEMA = "doc_id long, n_shingles long, set_hi long, set_lo long, sketch array<long>"


def _gram_sets(chunk: pa.RecordBatch) -> list[np.ndarray]:
    """Sorted distinct gram hashes of each text of the chunk."""
    raw, offsets = text_bytes(chunk.column("text"))
    raw = lower_ascii(raw)
    start, end, first = word_ranges(raw, offsets)
    words = RangeHash(raw)(start, end)
    by_width = [None, *(rolling(words, k) for k in range(1, WORDS + 1))]
    sets = []
    for lo, hi in zip(first[:-1].tolist(), first[1:].tolist(), strict=True):
        width = min(hi - lo, WORDS)
        sets.append(np.unique(by_width[width][lo : hi - width + 1]) if width else words[:0])
    return sets


def _long_lists(arrays: list[np.ndarray]) -> pa.Array:
    offsets = np.cumsum([0, *map(len, arrays)]).astype(np.int32)
    values = np.concatenate([*arrays, np.zeros(0, np.uint64)]).view(np.int64)
    return pa.ListArray.from_arrays(pa.array(offsets), pa.array(values))


def _describe(chunk: pa.RecordBatch) -> pa.RecordBatch:
    sets = _gram_sets(chunk)
    hi = [int(mix64(s ^ np.uint64(0x5851F42D4C957F2D)).sum(dtype=np.uint64).view(np.int64)) for s in sets]
    lo = [int(s.sum(dtype=np.uint64).view(np.int64)) for s in sets]
    sketches = [s if len(s) <= WHOLE else s[:SKETCH] for s in sets]
    return pa.RecordBatch.from_arrays(
        [chunk.column("doc_id"), pa.array([len(s) for s in sets], pa.int64()), pa.array(hi, pa.int64()),
         pa.array(lo, pa.int64()), _long_lists(sketches)],
        names=["doc_id", "n_shingles", "set_hi", "set_lo", "sketch"],
    )


def _parities(grams: np.ndarray) -> np.ndarray:
    """``PARITY_BITS`` bits: whether the number of grams that fall on each is odd."""
    odd = np.bincount((grams % np.uint64(PARITY_BITS)).astype(np.int64), minlength=PARITY_BITS) & 1
    return np.packbits(odd.astype(np.uint8)).view(np.uint64)


def _full(chunk: pa.RecordBatch) -> pa.RecordBatch:
    sets = _gram_sets(chunk)
    return pa.RecordBatch.from_arrays(
        [chunk.column("doc_id"), _long_lists(sets), _long_lists([_parities(s) for s in sets])],
        names=["set_id", "grams", "parities"],
    )


def _with_common_start(sets: DataFrame) -> DataFrame:
    """The ``set_id`` of sets that have one of their smallest gram hashes in common with another set."""
    start = F.slice("grams", 1, F.least(F.floor(F.col("n_shingles") / 4) + 1, F.lit(FIRST)).cast("int"))
    each = sets.select("set_id", F.explode(start).alias("gram"))
    common = each.groupBy("gram").agg(F.count("*").alias("df")).where("df > 1").select("gram")
    return each.join(common, "gram", "left_semi").select("set_id").distinct()


def _rare_grams(grams: DataFrame, shared) -> DataFrame:
    """Per set, its rarest grams that other sets have too, rare ones first.

    ``grams`` has set_id, n and an array ``grams``, of which similar sets share at
    least ``shared``.  ``spare`` is the number of grams that inverted lists need;
    enumerating 2-subsets takes one more.
    """
    each = grams.select("set_id", "n", F.size("grams").alias("size"), F.explode("grams").alias("gram"))
    counts = each.groupBy("gram").agg(F.count("*").alias("df")).where("df > 1")
    return (
        each.join(counts, "gram")
        .groupBy("set_id", "n", "size")
        .agg(F.sort_array(F.collect_list(F.struct("df", "gram"))).alias("rare"))
        .withColumn("spare", (F.size("rare") - shared + 1).cast("int"))
        .where("spare >= 1")
        .select("set_id", "n", "spare", F.expr("slice(rare, 1, spare + 1)").alias("rare"))
    )


def _boundary(rare: DataFrame) -> int:
    """Largest size of small sets: where enumerating 2-subsets and scanning lists cost least together.

    Costs are rows: one for each 2-subset, and two for each gram in a list, its posting and its
    comparison.  Both follow from the sets themselves, so long lists do not drive the cost up.
    """
    k = F.size("rare")
    rows = (
        rare.groupBy(F.least("n", F.lit(LARGEST_SMALL + 1)).alias("n"))
        .agg(F.sum(k * (k - 1) / 2).alias("subsets"), F.sum(2 * F.col("spare")).alias("lists"))
        .collect()  # one row per set size up to LARGEST_SMALL
    )

    def cost(limit: int) -> float:
        return sum(r["subsets"] for r in rows if r["n"] <= limit) + sum(r["lists"] for r in rows if r["n"] > 0.75 * limit)

    return min(range(2, LARGEST_SMALL + 1), key=cost)


def _postings(rare: DataFrame, limit: int) -> DataFrame:
    """(key, set_id, n): keys that similar sets have in common, without keys of one set.

    Of several keys that the same sets have, one stays.
    """
    subsets = F.expr(
        "flatten(transform(rare, (x, i) -> transform(slice(rare, i + 2, size(rare)), y -> xxhash64(x.gram, y.gram))))"
    )
    small = rare.where(F.col("n") <= limit).select(F.explode(subsets).alias("key"), "set_id", "n")
    # A large set's partner can be smaller by a quarter, so those sets post their single grams as well.
    large = rare.where(F.col("n") > 0.75 * limit).select(
        F.explode(F.expr("slice(rare, 1, spare)")).alias("gram"), "set_id", "n"
    )
    postings = small.unionByName(large.select(F.col("gram.gram").alias("key"), "set_id", "n"))
    heads = postings.groupBy("key").agg(
        F.min(F.struct("set_id", "n")).alias("head"), F.count("*").alias("members"), F.bit_xor(F.xxhash64("set_id")).alias("mark")
    )
    lists = heads.where("members > 1").groupBy("head", "members", "mark").agg(F.min("key").alias("key")).select("key", "head")
    return postings.join(lists, "key")


def _similar(pairs: DataFrame, grams: DataFrame) -> DataFrame:
    """The pairs (a, b) whose sets reach the similarity; most others already fail on a sketch."""
    for side in ("a", "b"):
        sketch = grams.select(F.col("set_id").alias(side), F.slice("grams", 1, SKETCH).alias(f"{side}_sketch"), F.col("n").alias(f"{side}_n"))
        pairs = pairs.join(sketch, side)
    enough = F.when(F.greatest("a_n", "b_n") <= SKETCH, 1).otherwise(MIN_SHARED)
    pairs = pairs.where(F.size(F.array_intersect("a_sketch", "b_sketch")) >= enough).select("a", "b")
    for side in ("a", "b"):
        pairs = pairs.join(grams.select(F.col("set_id").alias(side), F.col("grams").alias(f"{side}_grams")), side)
    both = F.size(F.array_intersect("a_grams", "b_grams"))
    return (
        pairs.select("a", "b", (F.size("a_grams") + F.size("b_grams")).alias("total"), both.alias("both"))
        .where("100 * both >= 75 * (total - both)")
        .select("a", "b")
    )


def _ordered(first: str, second: str) -> list:
    return [F.least(first, second).alias("a"), F.greatest(first, second).alias("b")]


def _near_groups(links: DataFrame) -> DataFrame:
    """(node, component) from two steps along ``links``, each to the smallest neighbour.

    Nodes with one label are connected; connected nodes may still have different labels.
    """
    both = links.select(F.col("a").alias("node"), F.col("b").alias("other")).unionByName(
        links.select(F.col("b").alias("node"), F.col("a").alias("other"))
    )
    step = both.groupBy("node").agg(F.least(F.min("other"), F.col("node")).alias("next"))
    further = step.select(F.col("node").alias("next"), F.col("next").alias("component"))
    return step.join(further, "next").select("node", "component")


def _apart(postings: DataFrame, groups: DataFrame) -> DataFrame:
    """Postings of lists whose members are not all in one of ``groups``, with each member's group.

    ``largest`` is the list's largest group, ``pick`` one of its members and ``length``
    the number of all members.
    """
    groups = groups.withColumnRenamed("node", "set_id")
    placed = postings.join(groups, "set_id", "left").withColumn("component", F.coalesce("component", "set_id"))
    pick = F.min(F.struct(F.xxhash64("key", "set_id"), F.struct("set_id", "n").alias("set")))["set"]
    parts = placed.groupBy("key", "component").agg(F.count("*").alias("members"), pick.alias("pick"))
    largest = parts.groupBy("key").agg(
        F.max(F.struct("members", "component", "pick")).alias("top"), F.count("*").alias("parts"), F.sum("members").alias("length")
    )
    largest = largest.where("parts > 1").select("key", F.col("top.component").alias("largest"), F.col("top.pick").alias("pick"), "length")
    return stored(placed.join(largest, "key"), "near-duplicates")


def _pairs_between_groups(apart: DataFrame, grams: DataFrame) -> DataFrame:
    """(a, b) of sets that share a list, are in different groups and may be similar by size and parities.

    A pair comes once from all long lists together, and once from each short one.
    """
    long_lists = apart.where(F.col("length") > SHORT_LIST).groupBy("set_id").agg(F.sort_array(F.collect_list("key")).alias("lists"))
    apart = apart.join(grams.select("set_id", "parities"), "set_id").join(long_lists, "set_id", "left")
    left = apart.where("component != largest").select(
        "key", *(F.col(c).alias(f"other_{c}") for c in ("set_id", "n", "component", "parities", "lists"))
    )
    # Each parity that differs stands for a gram of one set alone; similar sets have a seventh of such grams at most.
    differing = F.aggregate(
        F.zip_with("parities", "other_parities", lambda x, y: F.bit_count(x.bitwiseXOR(y))), F.lit(0), lambda s, x: s + x
    )
    first = F.get(F.array_intersect("lists", "other_lists"), F.lit(0))
    return (
        left.join(apart, "key")
        .where("component != other_component AND (component = largest OR other_set_id < set_id)")
        .where(FITS.format("n", "other_n"))
        .where(7 * differing <= F.col("n") + F.col("other_n"))
        .where((F.col("length") <= SHORT_LIST) | (first == F.col("key")))
        .select(*_ordered("other_set_id", "set_id"))
    )


def near_duplicates(docs: DataFrame) -> DataFrame:
    """(doc_id, n_shingles, component_id, set_id) of every document with a non-null id.

    ``component_id`` is the smallest id that links lead to, the own id
    included; ``set_id`` the smallest id with an equal set of grams.  Columns of
    ``docs`` other than ``doc_id`` and ``text`` are ignored.  An empty table
    gives an empty result.
    """
    shared_dir(docs.sparkSession)
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").where("doc_id IS NOT NULL")
    described = stored(map_text_chunks(docs, _describe, SET_SCHEMA), "near-duplicates")
    key = ["n_shingles", "set_hi", "set_lo"]
    sets = described.where("n_shingles > 0").groupBy(*key).agg(
        F.min("doc_id").alias("set_id"), F.first("sketch").alias("grams")
    )
    sets = stored(sets, "near-duplicates")
    likely = stored(_with_common_start(sets), "near-duplicates")
    sketches = sets.withColumnRenamed("n_shingles", "n").join(likely, "set_id", "left_semi")
    shared = F.when(F.col("n") <= EXACT, F.ceil(F.col("n") * 0.75)).otherwise(MIN_SHARED)
    maybe = stored(_postings(_rare_grams(sketches, shared), 0).select("set_id").distinct(), "near-duplicates")

    whole = map_text_chunks(docs.join(maybe, docs["doc_id"] == maybe["set_id"], "left_semi"), _full, "set_id long, grams array<long>, parities array<long>")
    # Rows that share an id give one set: the first in order.
    whole = whole.groupBy("set_id").agg(F.min(F.struct("grams", "parities")).alias("own")).select("set_id", "own.*")
    grams = stored(whole.withColumn("n", F.size("grams")), "near-duplicates")
    rare = stored(_rare_grams(grams, F.ceil(F.col("n") * 0.75)), "near-duplicates")
    postings = stored(_postings(rare, _boundary(rare)), "near-duplicates")

    tried = postings.where("set_id > head.set_id").where(FITS.format("n", "head.n")).select(*_ordered("head.set_id", "set_id"))
    tried = stored(tried.distinct(), "near-duplicates")
    links = stored(_similar(tried, grams), "near-duplicates")
    postings = postings.drop("head")

    apart = _apart(postings, _near_groups(links))
    again = apart.where("component != largest").where(FITS.format("n", "pick.n")).select(*_ordered("pick.set_id", "set_id"))
    again = stored(again.distinct().join(tried, ["a", "b"], "left_anti"), "near-duplicates")
    links = stored(links.unionByName(_similar(again, grams)), "near-duplicates")

    apart = _apart(postings, connected_components(links, "a", "b"))
    rest = _pairs_between_groups(apart, grams).distinct().join(tried.unionByName(again), ["a", "b"], "left_anti")
    links = stored(links.unionByName(_similar(stored(rest, "near-duplicates"), grams)), "near-duplicates")
    groups = connected_components(links, "a", "b")

    placed_sets = sets.join(groups, sets["set_id"] == groups["node"], "left").select(
        "n_shingles", "set_hi", "set_lo", "set_id", F.coalesce("component", "set_id").alias("component")
    )
    return described.drop("sketch").join(placed_sets, key, "left").select(
        "doc_id", "n_shingles", F.coalesce("component", "doc_id").alias("component_id"),
        F.coalesce("set_id", "doc_id").alias("set_id"),
    )


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate groups of the whole ``documents`` table."""
    return near_duplicates(read_table(spark, folder, "documents"))


def one_per_group(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """``docs`` with one row of each near-duplicate group: the one with the smallest id, or any if none has an id.

    Rows without words are no copies of each other and stay.
    """
    rows = numbered_rows(docs)

    def copies() -> DataFrame:
        groups = near_duplicates(rows.select(F.col("key").alias("doc_id"), "row.text"))
        groups = groups.select(F.col("doc_id").alias("key"), "component_id")
        order = F.struct(F.col("row.doc_id").isNull(), "row.doc_id", "key")
        places = rows.select("key", order.alias("place")).join(groups, "key")
        first = places.groupBy("component_id").agg(F.min("place").alias("place")).select("place.key")
        return rows.select("key").join(first, "key", "left_anti")

    return without_rows(rows, copies)
