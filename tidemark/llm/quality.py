"""Quality classifier: logistic regression over hashed word n-grams.

Tokens are runs of letters and digits, and runs of other characters, so that
markup, symbol noise and shouting leave their own marks.  Features are the
hashed single tokens and pairs of neighbours, weighted by the square root of
their count and scaled to unit length.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm import linear_model
from tidemark.llm.corpus import RangeHash, rolling, text_bytes
from tidemark.sources.tables import read_table

FOLDS, HELD_OUT = 3, 1

# 0 white space, 1 letters, digits and all bytes of non-ASCII characters, 2 anything else
_KIND = np.full(256, 2, dtype=np.uint8)
_KIND[[0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D]] = 0
_KIND[np.r_[48:58, 65:91, 97:123, 128:256]] = 1


def ngram_features(chunk: pa.RecordBatch) -> list[tuple[np.ndarray, np.ndarray]]:
    """Buckets and values of each text; bucket 0 is the intercept."""
    raw, offsets = text_bytes(chunk.column("text"))
    kind = _KIND[raw]
    change = np.ones(len(raw) + 1, dtype=bool)
    change[1:-1] = kind[1:] != kind[:-1]
    change[offsets] = True
    cuts = np.flatnonzero(change)
    start, end = cuts[:-1], cuts[1:]
    tokens = kind[start] > 0
    start, end = start[tokens], end[tokens]
    one = RangeHash(raw)(start, end)
    two = rolling(one, 2)
    first = np.searchsorted(start, offsets)
    found = []
    for lo, hi in zip(first[:-1].tolist(), first[1:].tolist(), strict=True):
        grams = np.concatenate([one[lo:hi], two[lo : max(hi - 1, lo)]]) % np.uint64(linear_model.BUCKETS - 1)
        at, count = np.unique(grams.astype(np.int64) + 1, return_counts=True)
        value = np.sqrt(count / max(count.sum(), 1)) * 4
        found.append((np.append(0, at), np.append(1.0, value)))
    return found


def quality_scores(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """(doc_id, held_out, score, predicted) of every row of ``docs``; score 1 means good text.

    Labels (doc_id, quality 0 or 1) of the held-out fold are never read; of the
    others a sample of at most ``linear_model.SAMPLE_ROWS`` trains the model.
    Null and empty texts get the score of the intercept alone.
    """
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    known = linear_model.sampled_labels(labels, "quality", FOLDS, HELD_OUT)
    weights = linear_model.fit(docs, known, ngram_features, alpha=0.3, l1=0.05)
    return linear_model.score(docs, weights, ngram_features, FOLDS, HELD_OUT)


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality of the whole ``documents`` table, learned from ``labels``."""
    return quality_scores(read_table(spark, folder, "documents"), read_table(spark, folder, "labels"))
