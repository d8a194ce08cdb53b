"""Even shards for training: a histogram sort with exact byte counts.

Documents are ordered by a hash of their text, then of their id, so that equal
texts stand together.  The borders between shards are found by counting: each
pass measures the exact bytes below evenly spaced probe keys and narrows the
search for each border to the gap that holds its target, until a probe is within
tolerance.  Only these counts reach the driver.  Then every row is moved once.

Borders are first sought between texts.  Only a group of copies too large for
the tolerance is cut, by the hash of the id.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark.session import stored
from tidemark.sources.tables import read_table

SHARDS = 8
TOLERANCE = 0.002  # of a shard's share, in bytes
PROBE_BITS = 10  # 1,024 probes per border and pass
BLOCK_ROWS = 4000  # rows numbered together inside a shard

LOWEST, HIGHEST = -(2**63), 2**63 - 1


def text_size() -> Column:
    """UTF-8 bytes of ``text`` plus one; a null text weighs one."""
    return F.coalesce(F.octet_length("text"), F.lit(0)).cast("long") + 1


def _keys() -> list[Column]:
    return [F.xxhash64("text").alias("text_key"), F.xxhash64("doc_id").alias("id_key")]


def _below(border: tuple[int, int]):
    text, ident = border
    return (F.col("text_key") < text) | ((F.col("text_key") == text) & (F.col("id_key") < ident))


def _counts(keys: DataFrame, gaps: list[tuple]) -> dict[tuple, list]:
    """Rows (cell, bytes, documents) of the cells between probes in each gap, in key order."""
    number, cell = F.lit(None), F.lit(None)
    for k, (text, low, bits) in enumerate(gaps):
        key = F.col("text_key" if text is None else "id_key")
        step = max(bits - PROBE_BITS, 0)
        inside = F.lit(True) if bits == 64 else F.shiftright(key, bits) == low >> bits
        if text is not None:
            inside = inside & (F.col("text_key") == text)
        number = F.when(inside, k).otherwise(number)
        cell = F.when(inside, F.shiftright(key, step) - (low >> step)).otherwise(cell)
    cells = keys.select(number.alias("gap"), cell.alias("cell"), "size").where("gap IS NOT NULL")
    found = {gap: [] for gap in gaps}
    for row in cells.groupBy("gap", "cell").agg(F.sum("size"), F.count("*")).collect():  # at most 1,024 for each gap
        found[gaps[row[0]]].append(tuple(row[1:]))
    return {gap: sorted(rows) for gap, rows in found.items()}


def find_borders(keys: DataFrame, shards: int, tolerance: float) -> list[tuple[int, int]]:
    """Borders (text key, id key) that cut ``keys`` (text_key, id_key, size) into parts of near equal size."""
    total = keys.agg(F.sum("size")).first()[0] or 0
    # Each border's gap (text key or None, lowest key, width in bits) and the bytes below it.
    open_gaps = {k: ((None, LOWEST, 64), 0) for k in range(1, shards)} if total else {}
    borders = {}
    while open_gaps:
        counts = _counts(keys, sorted({gap for gap, _ in open_gaps.values()}, key=str))
        for k, (gap, below) in list(open_gaps.items()):
            (text, low, bits), target = gap, total * k / shards
            step = max(bits - PROBE_BITS, 0)
            for cell, size, documents in counts[gap]:
                if below + size >= target:
                    break
                below += size
            over, under = below + size - target, target - below
            start = low + (cell << step)
            if min(over, under) <= tolerance * total / shards or documents == 1 or (step == 0 and text is not None):
                at = start if under <= over else min(start + (1 << step), HIGHEST)
                borders[k] = (at, LOWEST) if text is None else (text, at)
                del open_gaps[k]
            elif step:
                open_gaps[k] = ((text, start, step), below)
            else:
                open_gaps[k] = ((start, LOWEST, 64), below)  # cut between the copies of one text
    return [borders[k] for k in sorted(borders)]


def shard_documents(docs: DataFrame, shards: int = SHARDS, tolerance: float = TOLERANCE) -> DataFrame:
    """``docs`` with the columns ``shard`` (from 0) and ``slot`` (gapless from 0 in each shard).

    A row weighs the UTF-8 bytes of its text plus one; a null text weighs one.
    Shards differ by the tolerance or, where single documents are larger than
    that, by about one document.  Input columns of these two names are replaced.
    An empty table stays empty.
    """
    docs = docs.drop("shard", "slot")
    keys = stored(docs.select(*_keys(), text_size().alias("size")), "sharding")
    blocks = keys.count() // (shards * BLOCK_ROWS) + 1
    borders = find_borders(keys, shards, tolerance)

    def placed(rows: DataFrame) -> DataFrame:
        shard = sum((F.when(_below(b), 0).otherwise(1) for b in borders), F.lit(0))
        block = F.pmod(F.xxhash64("text_key", "id_key"), F.lit(blocks))
        return rows.withColumns({"shard": shard.cast("int"), "block": block})

    counts = placed(keys).groupBy("shard", "block").agg(F.count("*").alias("n"))
    before = F.sum("n").over(Window.partitionBy("shard").orderBy("block")) - F.col("n")
    counts = counts.select(F.col("shard").alias("in_shard"), F.col("block").alias("in_block"), before.alias("before"))
    # The row travels as one column, so that its own names cannot clash with the keys.
    rows = placed(docs.select(F.struct("*").alias("row"), *_keys()))
    inside = F.row_number().over(Window.partitionBy("shard", "block").orderBy("text_key", "id_key"))
    numbered = rows.withColumn("inside", inside)
    joined = numbered.join(counts, (F.col("shard") == F.col("in_shard")) & (F.col("block") == F.col("in_block")))
    return joined.select("row.*", "shard", (F.col("before") + F.col("inside") - 1).alias("slot"))


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Shard and slot of every row of ``documents``, with the size and checksum of its text."""
    docs = read_table(spark, folder, "documents")
    crc = F.crc32(F.coalesce(F.col("text"), F.lit("")).cast("binary"))
    # Keys and size follow from the text, so they are taken before the text is left behind.
    sharded = shard_documents(docs.select("doc_id", "text"))
    return sharded.select(
        "doc_id", text_size().alias("size"), crc.alias("text_crc32"), F.lit("bytes").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def into_shards(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """``docs`` with the shard and slot of every row."""
    return shard_documents(docs)
