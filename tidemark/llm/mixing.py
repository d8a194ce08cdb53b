"""Mix sources to target weights: a token budget handed down a tree of domains, languages and sources.

At each node the budget is split among the children by weight.  A child gets
at most what its documents can give in the allowed number of epochs; what it
cannot use goes to its siblings first, and only when all of them are full does
it remain with the parent's siblings.  Each source then reads its documents in a
seeded order: whole epochs, and a prefix of one more for the rest.  The prefix ends
at the document border nearest to its amount.  What it lacks or exceeds is carried on
to the next source of the tree, so again to siblings first.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark.session import stored
from tidemark.sources.tables import read_table

# Weights of tree nodes by path; nodes that are not named weigh 1.
WEIGHTS = {("long",): 2.0, ("short",): 1.0, ("long", "en"): 2.0, ("short", "en"): 2.0}
LONG_CHARS = 2000
CELL_ROWS = 2000  # rows of a source that are summed up one by one


def _share(nodes: DataFrame, parent: Sequence[str]) -> DataFrame:
    """Add ``amount``: each node's part of its parent's ``given``, by weight and at most its capacity.

    The water level is the largest of the levels that follow from taking the
    first k nodes, ordered by capacity per weight, as full.
    """
    group = Window.partitionBy(*parent)
    order = group.orderBy("fill", "path")
    full = F.coalesce(F.sum("capacity").over(order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    rest = F.sum("weight").over(order.rowsBetween(0, Window.unboundedFollowing))
    nodes = nodes.withColumn("fill", F.col("capacity") / F.col("weight")).withColumn("level", (F.col("given") - full) / rest)
    part = F.least("capacity", F.max("level").over(group) * F.col("weight"))
    all_full = F.sum("capacity").over(group) <= F.col("given")
    return nodes.withColumn("amount", F.when(all_full, F.col("capacity")).otherwise(part)).drop("fill", "level")


def budgets(leaves: DataFrame, levels: Sequence[str], weights: Mapping[tuple, float], budget: float, epochs: int) -> DataFrame:
    """``leaves`` (levels, tokens) with ``amount``: the tokens that each leaf may give."""
    named = {"/".join(path): float(w) for path, w in weights.items()}
    if any(w <= 0 for w in named.values()):
        raise ValueError("weights must be positive; leave out documents that must not be used")
    lookup = F.create_map(*(F.lit(x) for pair in named.items() for x in pair)) if named else F.lit(None).cast("map<string,double>")
    given = leaves.withColumn("given", F.lit(float(budget)))
    for depth in range(1, len(levels) + 1):
        path = F.concat_ws("/", *levels[:depth])
        nodes = given.groupBy(*levels[:depth]).agg(
            F.sum(F.col("tokens") * float(epochs)).alias("capacity"), F.max("given").alias("given")
        )
        nodes = nodes.withColumn("path", path).withColumn("weight", F.coalesce(lookup[F.col("path")], F.lit(1.0)))
        shares = _share(nodes, levels[: depth - 1]).select(*levels[:depth], F.col("amount").alias("given"))
        given = given.drop("given").join(shares, list(levels[:depth]))
    return given.withColumnRenamed("given", "amount")


def _last_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """For sources in tree order, where each one's prefix ends: its last document's key, or null for none."""
    carried = 0.0
    for batch in batches:
        keys = []
        for source in batch.to_pylist():
            target = source["rest"] + carried
            below, above = source["below"] or {"read": 0, "key": None}, source["above"]
            end = above if above and above["read"] - target < target - below["read"] else below
            carried = target - end["read"]
            keys.append(end["key"])
        yield pa.RecordBatch.from_arrays(
            [batch.column("leaf"), batch.column("whole"), pa.array(keys, pa.int64())], names=["leaf", "whole", "last_key"]
        )


def mix_sources(
    docs: DataFrame,
    levels: Mapping[str, object],
    weights: Mapping[tuple, float],
    budget_share: float,
    epochs: int,
    seed: int = 1,
) -> DataFrame:
    """The mixed documents: all columns of ``docs`` plus ``epoch`` (from 0), one row per reading.

    ``levels`` names the tree levels from the root down and gives the column
    expression of each; a null counts as "".  Tokens are words, with one at least
    for each document.  ``budget_share`` is the budget as a share of all tokens.  The
    mix misses it by half a document at most, unless all sources are read to the end.
    A source misses its amount by about a document, and by no more than the
    largest one.  A column ``epoch`` of ``docs`` is replaced.
    """
    docs = docs.drop("epoch")
    names = list(levels)
    tokens = F.greatest(F.size(F.split(F.trim(F.coalesce("text", F.lit(""))), r"\s+")), F.lit(1)).cast("long")
    key = F.xxhash64(F.lit(seed), "doc_id")
    level = {n: F.coalesce(F.expr(c).cast("string") if isinstance(c, str) else c.cast("string"), F.lit("")) for n, c in levels.items()}
    rows = stored(docs.select(*(c.alias(n) for n, c in level.items()), tokens.alias("tokens"), key.alias("key")), "mixing")
    leaves = rows.groupBy(*names).agg(F.sum("tokens").alias("tokens"), F.count("*").alias("n"))
    total = rows.agg(F.sum("tokens")).first()[0] or 0
    plan = budgets(leaves, names, weights, total * budget_share, epochs)
    whole = F.floor(F.col("amount") / F.col("tokens") + 1e-9)
    plan = plan.select(
        *names, "n", whole.alias("whole"), (F.col("amount") - whole * F.col("tokens")).alias("rest")
    )
    plan = stored(plan, "mixing")  # one row per source

    # Where the last epoch ends: sums over cells of the order, then row by row inside a cell.
    cells = F.greatest(F.ceil(F.col("n") / CELL_ROWS), F.lit(1))
    place = F.col("key").cast("double") / 2.0**64 + 0.5
    keyed = rows.join(plan, names).withColumn("cell", F.least(F.floor(place * cells), cells - 1))
    sums = keyed.groupBy(*names, "cell").agg(F.sum("tokens").alias("cell_tokens"))
    before = F.sum("cell_tokens").over(Window.partitionBy(*names).orderBy("cell")) - F.col("cell_tokens")
    sums = sums.withColumn("before", before).drop("cell_tokens")
    inside = F.sum("tokens").over(Window.partitionBy(*names, "cell").orderBy("key"))
    read = F.struct((F.col("before") + inside).alias("read"), "key")
    ends = keyed.join(sums, [*names, "cell"]).withColumn("end", read).groupBy(*names).agg(
        F.max(F.when(F.col("end.read") <= F.col("rest"), F.col("end"))).alias("below"),
        F.min(F.when((F.col("end.read") > F.col("rest")) & (F.col("whole") < epochs), F.col("end"))).alias("above"),
    )
    # One row per source passes through one task, which keeps a single number.
    plan = plan.join(ends, names, "left").select(F.struct(*names).alias("leaf"), "whole", "rest", "below", "above")
    plan = plan.repartition(1).sortWithinPartitions("leaf")
    plan = plan.mapInArrow(_last_keys, plan.select("leaf", "whole").schema.add("last_key", "long"))

    chosen = docs.select(F.struct("*").alias("row"), F.struct(*(c.alias(n) for n, c in level.items())).alias("leaf"), key.alias("key"))
    readings = F.col("whole") + F.when(F.col("key") <= F.col("last_key"), 1).otherwise(0)
    chosen = chosen.join(plan, "leaf").withColumn("readings", readings.cast("int")).where("readings > 0")
    return chosen.select("row.*", F.explode(F.sequence(F.lit(0), F.col("readings") - 1)).alias("epoch"))


def _levels() -> dict[str, object]:
    domain = F.when(F.length("text") >= LONG_CHARS, "long").otherwise("short")
    return {"domain": domain, "lang": F.col("lang"), "source": F.col("source")}


def mixed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """A training mix of ``documents``: as many tokens as there are, each source read up to four times."""
    docs = read_table(spark, folder, "documents")
    mixed = mix_sources(docs, _levels(), WEIGHTS, budget_share=1.0, epochs=4)
    return mixed.select("doc_id", _levels()["domain"].alias("domain"), "lang", "source", "epoch")


def to_target_weights(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """``docs`` cut to nine tenths of its tokens so that large sources weigh less; no document is repeated."""
    return mix_sources(docs, _levels(), WEIGHTS, budget_share=0.9, epochs=1).drop("epoch")
