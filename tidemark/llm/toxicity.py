"""Toxicity scores that see through disguised spelling: a noisy-channel decoder before a classifier.

Writers hide words by swapping letters for look-alike digits and symbols
("1d10t"), by repeating letters or by spacing them out.  For each disguised
token the decoder builds a lattice of the letters that each character may stand
for, of its absence and of word edges, and Viterbi search picks the spelling
that a character language model of the whole corpus finds most likely.  A
logistic regression then scores the restored text.  Its features are whole words and
word beginnings, so that inflected forms share what is learned.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm import linear_model
from tidemark.llm.corpus import (
    RangeHash,
    lower_ascii,
    numbered_rows,
    text_bytes,
    text_chunks,
    without_rows,
    word_ranges,
)
from tidemark.session import small_batches
from tidemark.sources.tables import read_table

FOLDS, HELD_OUT = 5, 0

# What a character may stand for, besides itself.
LOOKALIKES = {
    "0": "o", "1": "il", "3": "e", "4": "a", "5": "s", "6": "g", "7": "t", "8": "b", "9": "g",
    "@": "a", "$": "s", "!": "i", "|": "il", "+": "t", "(": "c", "*": "aeiou", "#": "h", "€": "e",
}

# Symbols of the language model: 0 word edge, 1-26 a-z, 27 any other letter.
SYMBOLS = 28
SWAP_COST, DROP_COST, DROP_REPEAT_COST = 1.0, 3.0, 0.5
LONE_COST = 3.0  # for a word of one letter between separators
COUNTED_BYTES = 2_000_000  # text whose letters are counted at once; each count gives thousands of rows

_LETTER = np.zeros(256, dtype=np.uint8)  # language model symbol of each byte; UTF-8 tails count as their letter
_LETTER[97:123] = np.arange(1, 27)
_LETTER[128:] = 27


def _bytes_of(chars: str) -> np.ndarray:
    table = np.zeros(256, dtype=bool)
    table[[ord(c) for c in chars]] = True
    return table


_PLAIN = _LETTER % 27 > 0
_ALIKE = _bytes_of("".join(c for c in LOOKALIKES if c.isascii()))
_BETWEEN = _bytes_of(".-_2")  # these disguise a word only between its letters
_SOLID = (_LETTER > 0) | _bytes_of("0123456789@$")  # all other bytes may be punctuation around a single letter
SPACED_OUT = 4  # so many single letters in a row are read as one word
_AS_WRITTEN = re.compile(rb"[a-z\x80-\xff]{2,}")


def disguised_tokens(raw: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Byte ranges of the tokens to restore, in order and without overlap.

    A token with letters is disguised when it holds a look-alike anywhere or a
    separator between letters, when a letter comes three times in a row, or when
    single letters and look-alikes are spaced out.
    """
    start, end, first = word_ranges(raw, offsets)
    if not len(start):
        return start, end

    def count(flags: np.ndarray) -> np.ndarray:
        sums = np.concatenate([[0], np.cumsum(flags)])
        return sums[end] - sums[start]

    padded = np.concatenate([raw, np.zeros(2, np.uint8)])
    at = [padded[k : len(raw) + k] for k in range(3)]
    plain = _PLAIN[raw]
    alike = _ALIKE[raw] | (at[0] == 0xE2) & (at[1] == 0x82) & (at[2] == 0xAC)  # the euro sign has three bytes
    letters, alikes, solid = count(plain), count(alike), count(_SOLID[raw])
    place = np.append(np.flatnonzero(plain), len(raw))
    first_letter, last_letter = place[np.searchsorted(place, start)], place[np.searchsorted(place, end) - 1]
    between = np.concatenate([[0], np.cumsum(_BETWEEN[raw])])
    mark = (alikes > 0) | (between[last_letter] > between[first_letter]) | (count(plain & (at[0] == at[1]) & (at[1] == at[2])) > 0)
    chosen = (letters > 0) & mark

    # Runs of single letters within one text become one token; punctuation may stand around and between them.
    glyph = (solid == 1) & (count(_SOLID[raw] & (plain | alike)) == 1) | (solid == 0) & (end - start == 1) & (alikes == 1)
    single = glyph | (solid == 0)
    new = np.ones(len(start) + 1, dtype=bool)
    new[1:-1] = ~single[1:] | ~single[:-1]
    new[first] = True
    run = np.flatnonzero(new)
    run_start, run_end = run[:-1], run[1:] - 1
    long = (np.add.reduceat(glyph, run_start, dtype=np.int64) >= SPACED_OUT) & (np.add.reduceat(letters * single, run_start) > 0)
    single_token = np.flatnonzero(chosen & ~single)
    starts = np.concatenate([start[single_token], start[run_start[long]]])
    ends = np.concatenate([end[single_token], end[run_end[long]]])
    order = np.argsort(starts, kind="stable")
    return starts[order], ends[order]


def _letter_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for chunk in text_chunks(batches, limit=COUNTED_BYTES):
        raw, offsets = text_bytes(chunk.column("text"))
        letters = _LETTER[lower_ascii(raw)].astype(np.int16)  # SYMBOLS ** 3 fits
        tail = np.flatnonzero((raw & 0xC0) == 0x80)
        keep = np.ones(len(raw), dtype=bool)
        keep[tail] = False
        letters = np.pad(letters[keep], (2, 1))
        triples = (letters[:-2] * SYMBOLS + letters[1:-1]) * SYMBOLS + letters[2:]
        count = np.bincount(triples, minlength=SYMBOLS**3)
        at = np.flatnonzero(count)
        yield pa.RecordBatch.from_arrays([pa.array(at), pa.array(count[at])], names=["triple", "n"])


def letter_model(docs: DataFrame) -> np.ndarray:
    """Log probability of each letter after the two before it, counted over all texts."""
    counts = docs.select("text").mapInArrow(_letter_counts, "triple long, n long")
    with small_batches(docs.sparkSession):
        rows = counts.groupBy("triple").agg(F.sum("n").alias("n")).collect()  # at most SYMBOLS ** 3 rows
    total = np.zeros(SYMBOLS**3)
    for row in rows:
        total[row["triple"]] = row["n"]
    total = total.reshape(SYMBOLS, SYMBOLS, SYMBOLS)
    pairs = total.sum(axis=0) + 0.5
    backed = pairs / pairs.sum(axis=1, keepdims=True)
    smoothed = (total + 5 * backed) / (total.sum(axis=2, keepdims=True) + 5)
    return np.log(smoothed)


def restore(token: str, model: list, apart: bool = False) -> str:
    """The most likely plain spelling of one disguised token; it may be several words.

    ``model`` is the nested list of log probabilities.  States are the last two
    letters; letters are kept, look-alikes swapped and separators left out.  With
    ``apart`` look-alikes may be left out, too, and both may be the edge of a word.
    """
    best: dict[tuple[int, int], tuple[float, tuple | None]] = {(0, 0): (0.0, None)}
    before = ""
    for char in token:
        if "a" <= char <= "z":
            choices = [(ord(char) - 96, char, 0.0)]
            if char == before:
                choices.append((-1, "", DROP_REPEAT_COST))
        elif char.isalpha():
            choices = [(27, char, 0.0)]
        else:
            choices = [(ord(c) - 96, c, SWAP_COST) for c in LOOKALIKES.get(char, "")]
            if not choices or apart and not char.isdigit():
                choices.append((-1, "", DROP_COST))
            if apart:
                choices.append((0, " ", SWAP_COST if char in LOOKALIKES else DROP_COST))
        before = char
        reached: dict[tuple[int, int], tuple[float, tuple | None]] = {}
        for (p, q), (score, path) in best.items():
            for symbol, letter, cost in choices:
                if symbol < 0:
                    state, value, new = (p, q), score - cost, path
                elif symbol == q == 0:  # still between words
                    state, value, new = (p, q), score - cost, path
                else:
                    lone = LONE_COST if symbol == p == 0 else 0.0
                    state, value, new = (q, symbol), score - cost - lone + model[p][q][symbol], (path, letter)
                if state not in reached or value > reached[state][0]:
                    reached[state] = (value, new)
        best = reached
    ended = ((score + (model[p][q][0] if q else 0.0), path) for (p, q), (score, path) in best.items())
    _, path = max(ended, key=lambda x: x[0])
    letters = []
    while path is not None:
        path, letter = path
        letters.append(letter)
    return "".join(reversed(letters)).strip()


def readings(token: bytes, model: list) -> bytes:
    """All words that a disguised token may stand for, so that no reading hides another.

    These are one word with every look-alike taken for a letter ("hat3" is
    "hate"), the words that arise when look-alikes and separators may be word
    edges ("you-idi0t99" is "you idiot"), and the runs of letters as written.
    """
    text = token.decode(errors="replace")
    words = f"{restore(text, model)} {restore(text, model, apart=True)}".encode().split()
    return b" ".join(dict.fromkeys(words + _AS_WRITTEN.findall(token)))


def restored_bytes(texts: pa.Array, model: list, known: dict[bytes, bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Lower-cased bytes and offsets of the texts with the readings of every disguised token; ``known`` remembers tokens."""
    raw, offsets = text_bytes(texts)
    raw = lower_ascii(raw)
    starts, ends = disguised_tokens(raw, offsets)
    whole, parts, done = raw.tobytes(), [], 0
    growth = np.zeros(len(starts) + 1, dtype=np.int64)
    for k, (lo, hi) in enumerate(zip(starts.tolist(), ends.tolist(), strict=True)):
        token = whole[lo:hi]
        if token not in known:
            if len(known) > 100_000:
                known.clear()
            known[token] = readings(token, model)
        parts += [whole[done:lo], known[token]]
        growth[k + 1] = len(known[token]) - (hi - lo)
        done = hi
    parts.append(whole[done:])
    moved = np.cumsum(growth)[np.searchsorted(starts, offsets)]
    return np.frombuffer(b"".join(parts), dtype=np.uint8), offsets + moved


def word_features(raw: np.ndarray, offsets: np.ndarray) -> list[tuple[np.ndarray, np.ndarray]]:
    """Buckets of the distinct words and word beginnings (4 to 7 bytes) of each text, plus the intercept."""
    inside = np.zeros(len(raw) + 2, dtype=bool)
    inside[1:-1] = _LETTER[raw] > 0
    change = inside[1:] != inside[:-1]
    change[offsets] |= inside[1:][offsets] & inside[:-1][offsets]
    starts = np.flatnonzero(inside[1:-1] & change[:-1])
    ends = np.flatnonzero(inside[1:-1] & change[1:]) + 1
    ranges = RangeHash(raw)
    first = np.searchsorted(starts, offsets)
    owner = np.repeat(np.arange(len(offsets) - 1), np.diff(first))
    hashes, owners = [ranges(starts, ends)], [owner]
    for k in range(4, 8):
        longer = ends - starts > k
        hashes.append(ranges(starts[longer], starts[longer] + k) ^ np.uint64(k))
        owners.append(owner[longer])
    bucket = (np.concatenate(hashes) % np.uint64(linear_model.BUCKETS - 1)).astype(np.int64) + 1
    both = np.sort(np.concatenate(owners) * linear_model.BUCKETS + bucket)
    both = both[np.diff(both, prepend=-1) > 0]
    bounds = np.searchsorted(both, np.arange(len(offsets)) * linear_model.BUCKETS)
    at = both % linear_model.BUCKETS
    return [
        (np.append(0, at[lo:hi]), np.ones(hi - lo + 1))
        for lo, hi in zip(bounds[:-1].tolist(), bounds[1:].tolist(), strict=True)
    ]


def toxicity_scores(docs: DataFrame, labels: DataFrame, scored: DataFrame | None = None) -> DataFrame:
    """(doc_id, held_out, score, predicted) of every row of ``docs``; score 1 means toxic.

    With ``scored`` (doc_id, text) its rows get the scores, and ``docs`` only serves to learn.

    The language model counts all texts.  Labels (doc_id, toxic 0 or 1) of the
    held-out fold are never read; of the others a sample of at most
    ``linear_model.SAMPLE_ROWS`` trains the classifier.  Null and empty texts
    get the score of the intercept alone.
    """
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    model = docs.sparkSession.sparkContext.broadcast(letter_model(docs).tolist())  # SYMBOLS ** 3 numbers
    known: dict[bytes, bytes] = {}

    def features(chunk: pa.RecordBatch) -> list[tuple[np.ndarray, np.ndarray]]:
        return word_features(*restored_bytes(chunk.column("text"), model.value, known))

    sample = linear_model.sampled_labels(labels, "toxic", FOLDS, HELD_OUT)
    weights = linear_model.fit(docs, sample, features, alpha=0.5, l1=8.0)
    return linear_model.score(docs if scored is None else scored, weights, features, FOLDS, HELD_OUT)


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of the whole ``documents`` table, learned from ``labels``."""
    return toxicity_scores(read_table(spark, folder, "documents"), read_table(spark, folder, "labels"))


def without_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """``docs`` without the rows that the classifier takes for toxic."""
    rows = numbered_rows(docs)
    by_key = rows.select(F.col("key").alias("doc_id"), "row.text")

    def toxic() -> DataFrame:
        scores = toxicity_scores(rows.select("row.doc_id", "row.text"), read_table(spark, folder, "labels"), by_key)
        return scores.where("predicted = 1").select(F.col("doc_id").alias("key"))

    return without_rows(rows, toxic)
