"""Near duplicates, repeated passages and classifiers against plain versions on small made-up texts."""

import hashlib
import random
import tempfile
import tracemalloc

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tidemark.llm import decontamination, jaccard_join, quality, repeated_text, toxicity
from tidemark.llm.corpus import text_bytes, text_chunks
from tidemark.session import BATCH_BYTES, stored

SCHEMA = "doc_id long, text string, lang string, n long, size long"


def frame(spark, texts):
    """Documents with column names that the operators use inside, too."""
    return spark.createDataFrame([(i, t, None, 1, None) for i, t in texts], SCHEMA)


def made_up(seed=3, n=60):
    """Random texts with exact and near copies, shared passages and odd rows."""
    r = random.Random(seed)
    words = [f"w{k}" for k in range(400)]
    passage = " ".join(r.choices(words, k=30))
    texts = [" ".join(r.choices(words, k=r.randint(8, 250))) for _ in range(n)]
    for k in range(0, n, 3):
        copy = texts[k].split()
        for _ in range(r.randint(0, 3)):
            copy[r.randrange(len(copy))] = "new"
        texts.append(" ".join(copy))
        texts.append(texts[k][: len(texts[k]) // 2] + " " + passage)
    texts += [None, "", "  \n ", "one two", "ONE two", "é" * 300, "a" * 1000, "a" * 400, passage + " " + passage]
    return list(enumerate(texts, start=5))


def test_near_duplicates_equal_brute_force(spark):
    texts = made_up()
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in jaccard_join.near_duplicates(frame(spark, texts)).collect()}
    sets = {}
    for i, text in texts:
        words = (text or "").lower().split()
        sets[i] = {tuple(words[k : k + 5]) for k in range(max(1, len(words) - 4))} if words else set()
    group = {i: i for i in sets}
    for a in sets:
        for b in sets:
            both = len(sets[a] & sets[b])
            if a < b and both and 100 * both >= 75 * len(sets[a] | sets[b]) and group[a] != group[b]:
                low, high = sorted((group[a], group[b]))
                group = {i: low if g == high else g for i, g in group.items()}
    assert got == {i: (len(sets[i]), group[i]) for i in sets}


def test_sets_that_meet_in_many_lists_are_paired_once(spark):
    """Twenty sets in three long lists, the last without the first set; two sets meet in a short one as well."""
    members = [(key, s) for key in (1, 2, 3) for s in range(20) if (key, s) != (3, 0)] + [(4, 5), (4, 6)]
    length = {1: 20, 2: 20, 3: 19, 4: 2}
    apart = spark.createDataFrame(
        [(key, s, 100, s, 6, length[key]) for key, s in members], "key long, set_id long, n int, component long, largest long, length long"
    )
    grams = spark.createDataFrame([(s, [7] * 8) for s in range(20)], "set_id long, parities array<long>")
    pairs = sorted((r.a, r.b) for r in jaccard_join._pairs_between_groups(apart, grams).collect())
    assert pairs == sorted([(a, b) for b in range(20) for a in range(b)] + [(5, 6)])


def test_lists_with_the_same_sets_count_once(spark):
    rare = [(s, 100, 3, [(2, g) for g in (11, 12, 13, 14)]) for s in (1, 2)] + [(3, 100, 1, [(2, 11), (2, 15)])]
    rare = spark.createDataFrame(rare, "set_id long, n int, spare int, rare array<struct<df:long,gram:long>>")
    lists = {}
    for r in jaccard_join._postings(rare, 0).collect():
        lists.setdefault(r.key, []).append(r.set_id)
    assert sorted(map(sorted, lists.values())) == [[1, 2], [1, 2, 3]]


def test_one_document_per_group_stays(spark):
    texts = [(3, "a b c d e f g h"), (1, "a b c d e f g h"), (2, "something else here"), (4, None), (4, None)]
    kept = jaccard_join.one_per_group(spark, frame(spark, texts), "")
    assert sorted(r.doc_id for r in kept.collect()) == [1, 2, 4, 4]
    assert kept.columns == frame(spark, texts).columns


def test_repeats_equal_brute_force(spark):
    texts = made_up()
    seen, want = set(), {}
    for i, text in texts:
        raw = (text or "").encode()
        gone = bytearray(len(raw))
        for k in range(len(raw) - 99):
            piece = raw[k : k + 100]
            if piece in seen:
                gone[k : k + 100] = b"\1" * 100
            seen.add(piece)
        want[i] = hashlib.sha256(bytes(b for b, g in zip(raw, gone, strict=True) if not g)).hexdigest()
    got = repeated_text.remove_repeats(frame(spark, texts)).select("doc_id", F.sha2("kept", 256)).collect()
    assert {r[0]: r[1] for r in got} == want


def test_wide_rows_reach_python_in_small_batches(spark):
    docs = spark.range(0, 2000, 1, 1).select(F.repeat(F.lit("word "), 2000).alias("text"))

    def sizes(batches):
        for batch in batches:
            yield pa.RecordBatch.from_arrays([pa.array([batch.nbytes])], names=["n"])

    before = spark.conf.get(BATCH_BYTES)
    got = [r.n for r in stored(docs.mapInArrow(sizes, "n long"), "batch-sizes").collect()]
    assert sum(got) >= 20_000_000 and max(got) < 5_000_000
    assert spark.conf.get(BATCH_BYTES) == before


@pytest.mark.parametrize(
    "work", [jaccard_join._full, lambda chunk: toxicity.word_features(*text_bytes(chunk.column("text")))]
)
def test_texts_take_little_memory_at_once(work):
    """Four megabytes of text, with many arrays as long as the text."""
    r = random.Random(2)
    words = [f"word{k}" for k in range(5000)]
    texts = [" ".join(r.choices(words, k=250)) for _ in range(2000)]
    batch = pa.RecordBatch.from_arrays([pa.array(range(2000)), pa.array(texts)], names=["doc_id", "text"])
    tracemalloc.start()
    try:
        for chunk in text_chunks([batch]):
            work(chunk)
        assert tracemalloc.get_traced_memory()[1] < 30_000_000
    finally:
        tracemalloc.stop()


def test_repeated_rows_are_no_copies_of_each_other(spark):
    rows = repeated_text.remove_repeats(frame(spark, [(1, "x y " * 50), (1, "x y " * 50), (None, "x y " * 50)])).collect()
    assert len({(r.doc_id, len(r.kept)) for r in rows}) == 2 and all(r.kept for r in rows)


@pytest.mark.parametrize("function", [jaccard_join.near_duplicates, repeated_text.remove_repeats])
def test_empty_tables_give_empty_results(spark, function):
    assert function(frame(spark, [])).count() == 0


def _labelled(spark, bad, column, times=2):
    r = random.Random(1)
    words = [f"word{k}" for k in range(200)]
    rows = []
    for i in range(300):
        text = r.choices(words, k=40)
        if i % 4 == 0:
            for _ in range(times):
                text[r.randrange(40)] = r.choice(bad)
        rows.append((i, " ".join(text)))
    rows += [(1000, None), (1001, "")]
    labels = [(i, int(i % 4 == 0)) for i in range(300)]
    return frame(spark, rows), spark.createDataFrame(labels, f"doc_id long, {column} int")


@pytest.mark.parametrize(
    ("score", "column", "times"), [(toxicity.toxicity_scores, "toxic", 2), (quality.quality_scores, "quality", 12)]
)
def test_classifiers_find_held_out_rows(spark, score, column, times):
    docs, labels = _labelled(spark, ["vilest", "rotten", "foulest"], column, times)  # a few words, or much of the text
    scored = {r.doc_id: r for r in score(docs, labels).collect()}
    assert len(scored) == 302 and all(0 <= r.score <= 1 for r in scored.values())
    held_out = [r for r in scored.values() if r.held_out and r.doc_id < 1000]
    right = sum(r.predicted == int(r.doc_id % 4 == 0) for r in held_out)
    assert right >= 0.9 * len(held_out)


def test_without_labels_every_score_is_a_half(spark):
    docs, labels = _labelled(spark, ["x"], "toxic")
    assert {r.score for r in toxicity.toxicity_scores(docs, labels.limit(0)).collect()} == {0.5}


def test_disguised_words_are_restored(spark):
    # Made-up disguises of a mild word.
    plain = frame(spark, [(1, "the stupid clown and the other stupid clown " * 20)])
    model = toxicity.letter_model(plain).tolist()
    for word in ("stup1d", "$tupid", "stuuuupid", "s t u p i d", "s.t.u.p.i.d", "stup!d"):
        assert toxicity.restore(word, model) == "stupid"


def test_disguised_words_are_found_and_hide_no_other(spark):
    # Made-up disguises of mild words.
    plain = frame(spark, [(1, "the stupid clown and you hate the other stupid clown on this page " * 20)])
    model = toxicity.letter_model(plain).tolist()
    expected = {"hat3": "hate", "$tup1d": "stupid", "c l 0 w n": "clown", "c l o w n.": "clown", "you-stupid": "stupid", "page3": "page", "hat€": "hate"}
    for disguise, word in expected.items():
        raw, offsets = toxicity.restored_bytes(pa.array(["the " + disguise, "other"]), model, {})
        assert word in raw[: offsets[1]].tobytes().decode().split(), disguise
        assert raw[offsets[1] :].tobytes() == b"other"
    for text in ("", "the other clown", "12 345", "1 2 3 4 5", "well. then"):
        raw, offsets = toxicity.restored_bytes(pa.array([text, None]), model, {})
        assert raw.tobytes() == text.encode() and offsets.tolist() == [0, len(text), len(text)]


def test_filters_judge_each_row_and_not_its_id(spark):
    docs, labels = _labelled(spark, ["vilest", "rotten", "foulest"], "toxic")
    folder = tempfile.mkdtemp(prefix="tidemark-test-")
    labels.write.parquet(f"{folder}/labels.parquet")
    item = " ".join(f"question{k}" for k in range(12))
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")
    bad, fine = "the vilest rotten foulest word1", "word1 word2 word3"
    more = frame(spark, [(None, bad), (2000, bad), (2000, fine), (None, fine)])
    kept = toxicity.without_toxic(spark, docs.unionByName(more), folder)
    assert kept.columns == docs.columns
    assert {(r.doc_id, r.text) for r in kept.where("doc_id IS NULL OR doc_id = 2000").collect()} == {(2000, fine), (None, fine)}
    leaks = frame(spark, [(None, item), (5, item), (5, fine), (None, fine)])
    assert {(r.doc_id, r.text) for r in decontamination.without_benchmark(spark, leaks, folder).collect()} == {(5, fine), (None, fine)}
    copies = frame(spark, [(7, item), (7, item), (None, item), (9, item), (7, bad), (None, fine), (None, fine)])
    single = jaccard_join.one_per_group(spark, copies, folder).collect()
    assert sorted((r.doc_id or 0, r.text) for r in single) == sorted([(7, item), (7, bad), (0, fine)])
