"""Importance resampling against a plain count over small made-up texts."""

import hashlib
import math
import random
import re
from collections import Counter
from zlib import crc32

from pyspark.sql import functions as F

from tidemark.llm import importance

SCHEMA = "doc_id long, text string, weight string"


def _runs(text, longest):
    words = re.findall("[0-9a-z\u0080-\U0010ffff]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return [" ".join(words[k : k + n]) for n in range(1, longest + 1) for k in range(len(words) - n + 1)]


def _expected(rows, target, longest, buckets, least, share):
    codes = [(i, [crc32(run.encode()) % buckets for run in _runs(text, longest)]) for i, text, _ in rows]
    s = Counter(c for _, found in codes for c in found)
    t = Counter(crc32(run.encode()) % buckets for text in target for run in _runs(text, longest))
    gain = [
        math.floor(1000 * math.log((t[b] + 1) * (s.total() + buckets) / ((s[b] + 1) * (t.total() + buckets)))) for b in range(buckets)
    ]
    out = []
    for i, found in codes:
        weight = sum(gain[c] for c in found) // len(found) if found else 0
        h = int(hashlib.sha256(f"2024:{i}".encode()).hexdigest()[:8], 16)
        out.append([i, len(found), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 2**32))), None])
    eligible = sorted((o for o in out if o[1] >= least), key=lambda o: (-o[3], o[0]))
    for rank, o in enumerate(eligible[: share * len(eligible) // 100], 1):
        o[4] = rank
    return sorted(map(tuple, out))


def test_draw_equals_a_plain_count(spark):
    r = random.Random(1)
    words = [f"Word{k}" for k in range(60)] + ["É", "straße", "x-y", "漢字", "a_b"]
    rows = [(i, ", ".join(r.choices(words, k=r.randint(0, 40))), "clash") for i in range(400)]
    rows += [(400, None, None), (401, "", None), (402, " \n?!", None), (403, "same " * 3000, None), (404, "same " * 3000, None)]
    target = [" ".join(words[:9])] * 5 + [None]
    docs = spark.createDataFrame(rows, SCHEMA)
    targets = spark.createDataFrame([(t,) for t in target], "text string")
    for longest, buckets in ((1, 10_000), (3, 97)):
        weighed = importance.weigh_documents(docs, targets, longest, buckets)
        got = importance.draw_share(weighed, F.col("n_features") >= 20, share=25)
        assert set(got.columns) == {"doc_id", "text", "n_features", "weight", "score", "rank"}
        got = sorted(map(tuple, got.select("doc_id", "n_features", "weight", "score", "rank").collect()))
        assert got == _expected(rows, target, longest, buckets, 20, 25)


def test_empty_tables_and_missing_ids(spark):
    docs = spark.createDataFrame([(None, "a b", "x"), (None, "a b", "x"), (1, "a b", "x")], SCHEMA)
    nothing = docs.limit(0)
    weighed = importance.weigh_documents(docs, nothing)
    drawn = importance.draw_share(weighed, F.col("n_features") > 0, share=100).collect()
    assert sorted(r["rank"] for r in drawn) == [1, 2, 3]
    assert importance.draw_share(importance.weigh_documents(nothing, docs), F.lit(True)).count() == 0
