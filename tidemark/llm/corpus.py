"""Shared pieces of the corpus operators: text chunks and word hashes.

The word hashes are computed with numpy over the UTF-8 bytes of many texts at
once, so that Python work per row stays small.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.session import stored, stored_alone

# Bytes of text handled at once inside a task; a longer single text is handled alone.
# The arrays of a chunk can take thirty times its size and more, and a Python worker keeps much of that memory.
CHUNK_BYTES = 200_000

U64 = np.uint64
_ODD = 0x9E3779B97F4A7C15
_ODD_INVERSE = pow(_ODD, -1, 2**64)
_SPACE = np.zeros(256, dtype=bool)
_SPACE[[0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D]] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32


def mix64(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values (the finalizer of the public splitmix64 generator)."""
    x = x ^ (x >> U64(30))
    x = x * U64(0xBF58476D1CE4E5B9)
    x = x ^ (x >> U64(27))
    x = x * U64(0x94D049BB133111EB)
    return x ^ (x >> U64(31))


_BYTE_VALUE = mix64(np.arange(1, 257, dtype=U64) * U64(_ODD))
_powers: dict[str, np.ndarray] = {}


def _power_table(name: str, base: int, n: int) -> np.ndarray:
    """base**0 .. base**(n-1) modulo 2**64, kept for the life of the Python worker."""
    have = _powers.get(name)
    if have is None or len(have) < n:
        steps = np.full(max(n, CHUNK_BYTES + 1024), base, dtype=U64)
        steps[0] = 1
        have = _powers[name] = np.cumprod(steps, dtype=U64)
    return have[:n]


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """UTF-8 bytes of all texts and the offsets of each text; a null text is empty."""
    texts = texts.cast(pa.large_string()).fill_null("")
    offsets = np.frombuffer(texts.buffers()[1], dtype=np.int64, count=len(texts) + 1 + texts.offset)[texts.offset :]
    data = texts.buffers()[2]
    size = int(offsets[-1] - offsets[0])
    raw = np.frombuffer(data, dtype=np.uint8, count=size, offset=int(offsets[0])) if size else np.zeros(0, np.uint8)
    return raw, offsets - offsets[0]


def text_chunks(
    batches: Iterable[pa.RecordBatch], column: str = "text", limit: int = CHUNK_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split record batches so that each part holds about ``limit`` bytes of text at most."""
    for batch in batches:
        if not batch.num_rows:
            continue
        _, offsets = text_bytes(batch.column(column))
        start = 0
        while start < batch.num_rows:
            end = int(np.searchsorted(offsets, offsets[start] + limit, side="right")) - 1
            end = min(max(end, start + 1), batch.num_rows)
            yield batch.slice(start, end - start)
            start = end


def map_text_chunks(df: DataFrame, work: Callable[[pa.RecordBatch], pa.RecordBatch], schema: str) -> DataFrame:
    """Apply ``work`` to bounded chunks of rows of ``df`` (which has a column ``text``)."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in text_chunks(batches):
            yield work(chunk)

    return df.mapInArrow(run, schema)


def numbered_rows(docs: DataFrame) -> DataFrame:
    """(key, row): every row of ``docs`` with a unique number, stored so that the numbers stay the same.

    Decisions about single rows go by this number, as ids may be absent or repeated.
    """
    return stored(docs.select(F.monotonically_increasing_id().alias("key"), F.struct("*").alias("row")), "corpus-rows")


def without_rows(rows: DataFrame, gone: Callable[[], DataFrame]) -> DataFrame:
    """The original rows of :func:`numbered_rows` whose ``key`` is not in the table that ``gone`` makes.

    The keys are stored first, and the steps to them removed.  So Spark knows their
    size: a small table goes to every task and the texts stay where they are, a
    large one is joined by shuffle.
    """
    return rows.join(stored_alone(lambda: gone().select("key").distinct(), "corpus-rejected"), "key", "left_anti").select("row.*")


class RangeHash:
    """Hashes of arbitrary byte ranges of one buffer, each in constant time."""

    def __init__(self, raw: np.ndarray):
        n = len(raw)
        self._sums = np.zeros(n + 1, dtype=U64)
        np.cumsum(_BYTE_VALUE[raw] * _power_table("up", _ODD, n), out=self._sums[1:])
        self._down = _power_table("down", _ODD_INVERSE, n + 1)

    def __call__(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        inner = (self._sums[end] - self._sums[start]) * self._down[start]
        return mix64(inner + (end - start).astype(U64) * U64(0xD6E8FEB86659FD93))


def word_ranges(raw: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and end of every whitespace-separated word, and the first word number of each text.

    The third array has one more entry than there are texts: text ``i`` owns
    words ``first[i]`` to ``first[i + 1] - 1``.
    """
    inside = np.zeros(len(raw) + 2, dtype=bool)
    inside[1:-1] = ~_SPACE[raw]
    starts_here = inside[1:-1] & ~inside[:-2]
    ends_here = inside[1:-1] & ~inside[2:]
    cuts = offsets[1:-1]
    cuts = cuts[(cuts > 0) & (cuts < len(raw))]
    starts_here[cuts] = inside[1:-1][cuts]  # a word never reaches over the end of its text
    ends_here[cuts - 1] = inside[1:-1][cuts - 1]
    start = np.flatnonzero(starts_here)
    return start, np.flatnonzero(ends_here) + 1, np.searchsorted(start, offsets)


def lower_ascii(raw: np.ndarray) -> np.ndarray:
    """The bytes with A-Z lower-cased."""
    return _LOWER[raw]


def rolling(words: np.ndarray, width: int) -> np.ndarray:
    """Hash of each run of ``width`` neighbouring words; one for every start."""
    n = max(len(words) - width + 1, 0)
    total = np.zeros(n, dtype=U64)
    for k in range(width):
        total = total * U64(_ODD) + words[k : n + k]
    return mix64(total + U64(width))
