"""Sparse logistic regression over hashed features, trained with follow-the-regularised-leader updates.

The learner reads a bounded sample of labelled documents in one task (see
``sampled_labels``); features of the sample and the scores of all documents
are computed in parallel.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.llm.corpus import map_text_chunks
from tidemark.session import small_batches

BUCKETS = 2**18
SAMPLE_ROWS = 20_000
UPDATES = 10_000

# One document's features: distinct bucket numbers and their values.
Features = Callable[[pa.RecordBatch], list[tuple[np.ndarray, np.ndarray]]]


def id_remainder(modulus: int):
    """CRC-32 of the id written as text, modulo ``modulus``: decides which rows are held out."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % modulus


def sampled_labels(labels: DataFrame, column: str, modulus: int, held_out: int, rows: int = SAMPLE_ROWS) -> DataFrame:
    """(doc_id, label) of at most ``rows`` labelled ids outside the held-out fold, picked by hash."""
    usable = labels.select(F.col("doc_id").cast("long").alias("doc_id"), F.col(column).cast("int").alias("label"))
    usable = usable.where(F.col("label").isin(0, 1) & (id_remainder(modulus) != held_out))
    return usable.orderBy(F.xxhash64("doc_id"), "doc_id", "label").limit(rows)


def _train(rows: list[tuple[np.ndarray, np.ndarray, int]], alpha: float, l1: float, l2: float) -> np.ndarray:
    """Per-coordinate follow-the-regularised-leader updates (McMahan et al., KDD 2013).

    Bucket 0 holds the intercept.  Small samples are passed over more often, for ``UPDATES`` updates or so.
    """
    z, n = np.zeros(BUCKETS), np.zeros(BUCKETS)
    rate = np.random.default_rng(7)

    def weights(at: np.ndarray) -> np.ndarray:
        zi = z[at]
        pull = np.where(at == 0, 0.0, l1)
        return np.where(np.abs(zi) <= pull, 0.0, (np.sign(zi) * pull - zi) / ((1 + np.sqrt(n[at])) / alpha + l2))

    for _ in range(int(np.clip(UPDATES // len(rows), 2, 30))):
        for k in rate.permutation(len(rows)):
            at, value, label = rows[k][0], rows[k][1].astype(np.float64), rows[k][2]
            w = weights(at)
            p = 1 / (1 + np.exp(-np.clip(w @ value, -35, 35)))
            g = (p - label) * value
            grown = n[at] + g * g
            z[at] += g - (np.sqrt(grown) - np.sqrt(n[at])) / alpha * w
            n[at] = grown
    return weights(np.arange(BUCKETS))


def fit(
    docs: DataFrame, labels: DataFrame, features: Features, alpha: float = 0.1, l1: float = 0.5, l2: float = 1.0
) -> np.ndarray:
    """Weights learned from the documents that ``labels`` (doc_id, label; bounded) names.

    Without any labelled document all weights are zero, so that every score is one half.
    """

    def sparse(chunk: pa.RecordBatch) -> pa.RecordBatch:
        found = features(chunk)
        return pa.RecordBatch.from_arrays(
            [chunk.column("doc_id"), chunk.column("label"), pa.array([f[0].astype(np.int32) for f in found], pa.list_(pa.int32())),
             pa.array([f[1].astype(np.float32) for f in found], pa.list_(pa.float32()))],
            names=["doc_id", "label", "at", "value"],
        )

    def learn(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        rows = pd.concat([*batches, pd.DataFrame({"doc_id": [], "label": [], "at": [], "value": []})])
        rows = rows.sort_values("doc_id", kind="stable")  # the same model whatever the order of arrival
        if len(rows):
            w = _train(list(zip(rows["at"], rows["value"], rows["label"], strict=True)), alpha, l1, l2)
            at = np.flatnonzero(w)
            yield pd.DataFrame({"at": at, "weight": w[at]})

    sample = docs.select("doc_id", "text").join(F.broadcast(labels), "doc_id")
    rows = map_text_chunks(sample, sparse, "doc_id long, label int, at array<int>, value array<float>")
    with small_batches(docs.sparkSession):
        model = rows.repartition(1).mapInPandas(learn, "at long, weight double").toPandas()
    weights = np.zeros(BUCKETS)
    weights[model["at"].astype(int)] = model["weight"]
    return weights


def score(docs: DataFrame, weights: np.ndarray, features: Features, modulus: int, held_out: int) -> DataFrame:
    """(doc_id, held_out, score, predicted) of every document: a sparse dot product, squashed to 0..1."""
    shared = docs.sparkSession.sparkContext.broadcast(weights)  # BUCKETS doubles: 2 MB

    def run(chunk: pa.RecordBatch) -> pa.RecordBatch:
        w = shared.value
        logit = np.array([w[at] @ value for at, value in features(chunk)])
        return pa.RecordBatch.from_arrays(
            [chunk.column("doc_id"), pa.array(1 / (1 + np.exp(-np.clip(logit, -35, 35))), pa.float64())],
            names=["doc_id", "score"],
        )

    scored = map_text_chunks(docs.select("doc_id", "text"), run, "doc_id long, score double")
    return scored.select(
        "doc_id",
        F.coalesce(id_remainder(modulus) == held_out, F.lit(False)).alias("held_out"),
        "score",
        (F.col("score") >= 0.5).cast("int").alias("predicted"),
    )
