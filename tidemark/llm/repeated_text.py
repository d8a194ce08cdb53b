"""Remove long passages that occur earlier in the corpus: text windows grouped by hashes.

A byte is removed when a string of ``LENGTH`` bytes that covers it also starts
earlier: in a document with a smaller id, or further up in the same one.
Only whole windows of ``LENGTH`` bytes matter, and only whether they are equal.
So windows are not sorted by their bytes but grouped in steps, and whatever
stands alone after a step is done:

1. Windows are grouped by their *anchor*: the ``GRAM`` bytes inside it
   whose hash is smallest.  Equal windows have equal anchors in equal places.
   Neighbouring windows with the same anchor travel as one run, which keeps the
   table of windows at about three records per hundred bytes.
2. Runs are grouped by their whole content.  In each group of equal
   runs all but the first are repeats.  An anchor seen in one run only is done.
3. Where an anchor has different runs, such as at the edges of a copied passage,
   the first run of each kind is opened into its windows, which are grouped by
   their full content.  Again all but the first of each group are repeats.

Equality of strings is judged by 64-bit hashes.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark.llm.corpus import RangeHash, map_text_chunks, mix64, text_bytes
from tidemark.session import stored
from tidemark.sources.tables import read_table

LENGTH = 100
GRAM = 32
PIECE = 2**23  # a longer text is looked through in pieces of so many window starts


def _window_starts(offsets: np.ndarray, size: int) -> np.ndarray:
    """True where a whole window of one text starts."""
    change = np.zeros(size + 1, dtype=np.int64)
    whole = np.diff(offsets) >= LENGTH
    np.add.at(change, offsets[:-1][whole], 1)
    np.add.at(change, offsets[1:][whole] - LENGTH + 1, -1)
    return np.cumsum(change)[:-1] > 0


def _runs(raw: np.ndarray, offsets: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
    """(start, width, anchor hash, content hash) of every run of windows with one anchor."""
    allowed = _window_starts(offsets, len(raw))
    first_of_text = np.zeros(len(raw) + 1, dtype=bool)
    first_of_text[offsets] = True
    for base in range(0, max(len(raw) - LENGTH + 1, 0), PIECE):
        piece = raw[base : base + PIECE + LENGTH - 1]
        n = len(piece) - LENGTH + 1
        ranges = RangeHash(piece)
        at = np.arange(len(piece) - GRAM + 1)
        gram = ranges(at, at + GRAM)
        # The smallest hash within reach of each start; low bits hold the place, so the leftmost wins a tie.
        lowest = (gram & ~np.uint64(0xFFFFFF)) | at.astype(np.uint64)
        reach, have = LENGTH - GRAM + 1, 1
        while have < reach:
            step = min(have, reach - have)
            lowest = np.minimum(lowest[:-step], lowest[step:])
            have += step
        anchor = (lowest[:n] & np.uint64(0xFFFFFF)).astype(np.int64)
        ok = allowed[base : base + n]
        begins = ok.copy()
        begins[1:] &= (anchor[1:] != anchor[:-1]) | ~ok[:-1] | first_of_text[base + 1 : base + n]
        start = np.flatnonzero(begins)
        if not len(start):
            continue
        stops = np.concatenate([~ok | begins, [True]])
        stop = np.flatnonzero(stops)
        width = stop[np.searchsorted(stop, start, side="right")] - start
        content = mix64(ranges(start, start + width + LENGTH - 1) + (anchor[start] - start).astype(np.uint64))
        yield start + base, width, gram[anchor[start]], content


def _later_copies(order: np.ndarray, *keys: np.ndarray) -> np.ndarray:
    """True for every row that has a row with equal keys and a smaller place in ``order``."""
    by = np.lexsort((order, *keys))
    same = np.ones(len(by), dtype=bool)
    same[:1] = False
    for key in keys:
        same[1:] &= key[by][1:] == key[by][:-1]
    head = np.maximum.accumulate(np.where(same, 0, np.arange(len(by))))
    later = np.zeros(len(by), dtype=bool)
    later[by] = order[by] > order[by][head]
    return later


def _places(ids: np.ndarray, offsets: np.ndarray, start: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Document id, place inside the text, and rank by (id, place) of positions in a chunk."""
    text = np.searchsorted(offsets, start, side="right") - 1
    inside = start - offsets[text]
    rank = np.empty(len(start), dtype=np.int64)
    by = np.lexsort((inside, ids[text]))
    new = np.ones(len(by), dtype=np.int64)
    new[1:] = (np.diff(ids[text][by]) != 0) | (np.diff(inside[by]) != 0)
    rank[by] = np.cumsum(new)
    return ids[text], inside, rank


def _merged(ids: np.ndarray, start: np.ndarray, width: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Join runs of window starts that follow each other within a document."""
    by = np.lexsort((start, ids))
    ids, start, width = ids[by], start[by], width[by]
    new = np.ones(len(ids), dtype=bool)
    new[1:] = (ids[1:] != ids[:-1]) | (start[1:] != start[:-1] + width[:-1])
    heads = np.flatnonzero(new)
    return ids[heads], start[heads], np.add.reduceat(width, heads) if len(heads) else width[:0]


RUN_SCHEMA = "digit long, content long, doc_id long, start int, width int, repeated boolean"


def _rows(digit, content, ids, start, width, repeated) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays(
        [pa.array(digit.view(np.int64)), pa.array(content.view(np.int64)), pa.array(ids), pa.array(start.astype(np.int32)),
         pa.array(width.astype(np.int32)), pa.array(repeated)],
        names=["digit", "content", "doc_id", "start", "width", "repeated"],
    )


def _settle(ids, offsets, start, width, digit, content) -> pa.RecordBatch:
    """Rows for the next sort; what the chunk itself shows to be a repeat needs no comparison any more."""
    owner, inside, rank = _places(ids, offsets, start)
    known = _later_copies(rank, content, digit) if len(start) else np.zeros(0, bool)
    again, again_start, again_width = _merged(owner[known], inside[known], width[known])
    spread = mix64(again.view(np.uint64) ^ mix64(again_start.astype(np.uint64)))  # these rows go anywhere
    return _rows(
        np.concatenate([digit[~known], spread]), np.concatenate([content[~known], spread]),
        np.concatenate([owner[~known], again]), np.concatenate([inside[~known], again_start]),
        np.concatenate([width[~known], again_width]), np.arange(len(again) + (~known).sum()) >= (~known).sum(),
    )


def _chunk_runs(chunk: pa.RecordBatch) -> pa.RecordBatch:
    raw, offsets = text_bytes(chunk.column("text"))
    found = list(_runs(raw, offsets)) or [(np.zeros(0, np.int64),) * 2 + (np.zeros(0, np.uint64),) * 2]
    start, width, digit, content = (np.concatenate(x) for x in zip(*found, strict=True))
    return _settle(chunk.column("doc_id").to_numpy(), offsets, start, width, digit, content)


def _chunk_windows(chunk: pa.RecordBatch) -> pa.RecordBatch:
    raw, offsets = text_bytes(chunk.column("text"))
    opened = chunk.column("opened")
    runs = opened.flatten()
    first = np.repeat(offsets[:-1], np.diff(opened.offsets.to_numpy())) + runs.field(0).to_numpy()
    width = runs.field(1).to_numpy().astype(np.int64)
    start = np.repeat(first - np.cumsum(width) + width, width) + np.arange(width.sum())
    start = start[start + LENGTH <= len(raw)]  # only rows that share an id can reach further
    window = RangeHash(raw)(start, start + LENGTH)
    return _settle(chunk.column("doc_id").to_numpy(), offsets, start, np.ones(len(start), np.int64), window, window)


def _without(chunk: pa.RecordBatch) -> pa.RecordBatch:
    raw, offsets = text_bytes(chunk.column("text"))
    kept, spans = [], []
    for k, runs in enumerate(chunk.column("runs").to_pylist()):
        text = raw[offsets[k] : offsets[k + 1]]
        cover = np.zeros(len(text) + 1, dtype=np.int32)
        for run in runs or ():
            cover[min(run["start"], len(text))] += 1
            cover[min(run["start"] + run["width"] + LENGTH - 1, len(text))] -= 1
        gone = np.cumsum(cover[:-1]) > 0
        kept.append(text[~gone].tobytes())
        edges = np.flatnonzero(np.diff(gone.astype(np.int8), prepend=0, append=0)).tolist()
        spans.append([{"start": a, "end": b} for a, b in zip(edges[::2], edges[1::2], strict=True)])
    return pa.RecordBatch.from_arrays(
        [chunk.column("doc_id"), pa.array(np.diff(offsets)), pa.array(kept, pa.binary()),
         pa.array(spans, pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())])))],
        names=["doc_id", "n_bytes", "kept", "removed"],
    )


def remove_repeats(docs: DataFrame) -> DataFrame:
    """(doc_id, n_bytes, kept, removed) of every document.

    ``kept`` has the remaining bytes and ``removed`` the maximal removed
    ranges, start included and end not.  A null text is empty.  Rows without an
    id keep their text and are not compared.  Rows that share an id count as
    one document: each loses what any of them loses.  Other columns are ignored.
    """
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    named = docs.where("doc_id IS NOT NULL")
    place = Window.partitionBy("digit", "content").orderBy("doc_id", "start")
    anchor = Window.partitionBy("digit")
    runs = (
        map_text_chunks(named, _chunk_runs, RUN_SCHEMA)
        .repartition("digit")
        .withColumn("again", F.col("repeated") | (F.rank().over(place) > 1))
        .withColumn("open", ~F.col("again") & (F.min("content").over(anchor) != F.max("content").over(anchor)))
        .where("again OR open")
        .select("doc_id", "start", "width", "open")
    )
    runs = stored(runs, "repeated-text")
    opened = runs.where("open").groupBy("doc_id").agg(F.collect_list(F.struct("start", "width")).alias("opened"))
    windows = (
        map_text_chunks(named.join(opened, "doc_id"), _chunk_windows, RUN_SCHEMA)
        .withColumn("again", F.col("repeated") | (F.rank().over(place) > 1))
        .where("again")
        .select("doc_id", "start", "width")
    )
    windows = stored(windows, "repeated-text")  # many windows were moved for it; their files go before the texts move again
    repeats = runs.where("NOT open").select("doc_id", "start", "width").unionByName(windows)
    per_document = repeats.groupBy("doc_id").agg(F.collect_list(F.struct("start", "width")).alias("runs"))
    schema = "doc_id long, n_bytes long, kept binary, removed array<struct<start: long, end: long>>"
    nameless = docs.where("doc_id IS NULL").withColumn("runs", F.lit(None).cast(per_document.schema["runs"].dataType))
    return map_text_chunks(named.join(per_document, "doc_id", "left").unionByName(nameless), _without, schema)


def repeated_text_report(spark: SparkSession, folder: str) -> DataFrame:
    """What the removal of repeats leaves of every row of ``documents``."""
    return remove_repeats(read_table(spark, folder, "documents")).select(
        "doc_id",
        "n_bytes",
        (F.col("n_bytes") - F.length("kept")).alias("n_removed"),
        F.size("removed").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )
