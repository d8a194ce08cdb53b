"""Removal of frequent lines against a plain count over small made-up texts."""

import random
from collections import Counter

from tidemark.llm import line_dedup

SPACES = " \t\n\x0b\x0c\r"


def _key(line):
    return "".join(c.lower() if "A" <= c <= "Z" else c for c in line.strip(SPACES))


def _expected(rows, documents, least):
    found = Counter()
    for _, text, _ in rows:
        found.update({_key(line) for line in (text or "").split("\n")})
    out = []
    for i, text, other in rows:
        lines = (text or "").split("\n")
        kept = [x for x in lines if len(_key(x)) < least or found[_key(x)] < documents]
        out.append((i, other, None if text is None else "\n".join(kept), len(lines), len(lines) - len(kept)))
    return out


def test_frequent_lines_go_everywhere(spark, monkeypatch):
    r = random.Random(3)
    common = ["Home | About", "  home | ABOUT\t", "É È", "é è", "", " ", " x", "x", "Ok"]
    rows = [
        (i, "\n".join(r.choice(common) if r.random() < 0.4 else f"line {r.randint(0, 400)}" for _ in range(r.randint(1, 12))), i)
        for i in range(300)
    ]
    rows += [(7, None, None), (7, "", 1), (7, "Home | About", 2), (7, "Home | About", 2), (None, "x\n" * 3000 + "own line", 3)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, n_dropped long")
    renamed = spark.createDataFrame(rows, "doc_id long, text string, `key.hash` long")
    for heavy in (line_dedup.HEAVY, 5):  # with 5, only the most frequent lines are sent to every task
        monkeypatch.setattr(line_dedup, "HEAVY", heavy)
        for documents, least in ((10, 1), (3, 3)):
            got = line_dedup.drop_frequent_lines(renamed, documents, least)
            got = [tuple(row) for row in got.select("doc_id", "`key.hash`", "text", "n_lines", "n_dropped").collect()]
            assert Counter(got) == Counter(_expected(rows, documents, least))
    assert line_dedup.drop_frequent_lines(docs).columns == ["doc_id", "text", "n_lines", "n_dropped"]
    assert line_dedup.drop_frequent_lines(docs.limit(0)).count() == 0
