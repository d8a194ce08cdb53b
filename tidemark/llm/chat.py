"""Chat transcripts for training: cumulative snapshots collapse into the longest one, which is rendered.

Chat services often log a conversation anew after each turn.  Every logged
conversation gets a rolling hash after each turn.  One whose final hash occurs
inside a longer conversation is a prefix of it and goes; of equal ones the
smallest id stays.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark.sources.tables import read_table

TURN = "<|im_start|>{role}\n{text}<|im_end|>\n"


def maximal_conversations(turns: DataFrame, template: str = TURN) -> DataFrame:
    """(conv_id, n_turns, snapshots, rendered) of the conversations that are no prefix of another.

    ``turns`` has conv_id, turn, role and text.  Repeated rows count once.
    Turns are ordered by number, those with equal numbers by role and text.
    A null role or text counts as empty.  Rows without a conversation id are
    left out.  ``snapshots`` counts the equal conversations that one row stands for.
    ``template`` has the places {role} and {text}, in this order.  Markers of the
    template such as <|im_end|> get a space inside where a role or text has them, so
    that no text can pass for a turn.  An empty table gives no rows.
    """
    role, text = (F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in ("role", "text"))
    turns = turns.where("conv_id IS NOT NULL").select("conv_id", "turn", role, text)
    in_order = Window.partitionBy("conv_id").orderBy(F.col("turn").asc_nulls_last(), "role", "text")
    again = F.struct("turn", "role", "text").eqNullSafe(F.lag(F.struct("turn", "role", "text")).over(in_order))
    turns = turns.withColumn("again", again).where("NOT again").withColumn("place", F.row_number().over(in_order))
    # Each turn's hash covers its place, so exclusive or over the turns so far identifies the whole prefix.
    for k in (1, 2):
        turns = turns.withColumn(f"hash{k}", F.bit_xor(F.xxhash64(F.lit(k), "place", "role", "text")).over(in_order))
    head, rest = template.split("{role}")
    middle, tail = rest.split("{text}")
    said = {"role": F.col("role"), "text": F.col("text")}
    for marker in sorted(set(re.findall(r"<\|.*?\|>", template))):
        said = {k: F.replace(v, F.lit(marker), F.lit(marker.replace("<|", "< |"))) for k, v in said.items()}
    line = F.concat(F.lit(head), said["role"], F.lit(middle), said["text"], F.lit(tail))
    talks = turns.groupBy("conv_id").agg(
        F.count("*").alias("n_turns"),
        F.array_sort(F.collect_list(F.struct("place", "hash1", "hash2"))).alias("prefixes"),
        F.array_sort(F.collect_list(F.struct("place", line.alias("line")))).alias("lines"),
    )
    last = F.element_at("prefixes", -1)
    whole = talks.select("conv_id", last.alias("whole"))
    inner = talks.select(F.explode(F.expr("slice(prefixes, 1, size(prefixes) - 1)")).alias("whole")).distinct()
    kept = (
        whole.groupBy("whole").agg(F.min("conv_id").alias("conv_id"), F.count("*").alias("snapshots"))
        .join(inner, "whole", "left_anti")
        .select("conv_id", "snapshots")
    )
    return talks.join(kept, "conv_id").select(
        "conv_id", "n_turns", "snapshots", F.concat_ws("", F.col("lines.line")).alias("rendered")
    )


def rendered_conversations(spark: SparkSession, folder: str) -> DataFrame:
    """Training transcripts of the whole ``conversations`` table."""
    return maximal_conversations(read_table(spark, folder, "conversations"))
