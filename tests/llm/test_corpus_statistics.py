"""Phrases, spelling variants and compression scores against plain Python on made-up texts."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
from brute import LOWER
from pyspark.sql import functions as F

from rentlake.llm import collocations, compression, spelling

SCHEMA = "doc_id long, lang string, text string, n long, score string"  # the last two clash with operators' own names


def plain_collocations(rows, longest, least, top, percent=50):
    counts, totals, out = defaultdict(Counter), Counter(), []
    for lang, text in rows:
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", (text or "").translate(LOWER)):
            words = re.findall(r"[^\x20\x09]+", piece)
            totals[lang or "und"] += len(words)
            for size in range(1, longest + 1):
                counts[lang or "und"].update(tuple(words[i:i + size]) for i in range(len(words) - size + 1))
    for lang, count in counts.items():
        frequent = {p: a for p, a in count.items() if len(p) > 1 and a >= least}
        longer = Counter()
        for p, a in frequent.items():
            for size in range(2, len(p)):
                for i in range(len(p) - size + 1):
                    longer[p[i:i + size]] = max(longer[p[i:i + size]], a)
        found = []
        for p, a in frequent.items():
            if 100 * longer[p] < percent * a:
                score, cut = min((10**6 * a * a // (count[p[:k]] * count[p[k:]]), k) for k in range(1, len(p)))
                found.append((-score, -a, " ".join(p).encode(), count[p[:cut]], count[p[cut:]]))
        out += [(lang, i, p.decode(), -a, left, right, totals[lang], -s) for i, (s, a, p, left, right) in enumerate(sorted(found)[:top], 1)]
    return sorted(out)


def phrase_texts(n=60):
    """Made-up texts with fixed phrases, some inside longer ones, ties, empty, null and very long texts."""
    rng = random.Random(5)
    vocabulary = [f"{a}{b}" for a in "abcdé" for b in ("x", "ya", "世")]
    phrases = ["New York City", "new  york\tCity hall", "ñu ñu ñu ñu", "of the"]
    texts = [None, "", " \t", "...", "\n\n", "One", " ".join(rng.choices(vocabulary, k=20_000)), "of the " * 3_000]
    while len(texts) < n:
        texts.append("".join(rng.choice(phrases + vocabulary) + rng.choice([" ", " ", " ", ", ", "\n", "\x0b"]) for _ in range(rng.randint(1, 80))))
    return [(i, rng.choice(["en", "es", None]), t) for i, t in enumerate(texts)]


@pytest.mark.parametrize(("longest", "least", "top"), [(3, 10, 2_000), (5, 4, 40), (2, 2, 7)])
def test_collocations(spark, longest, least, top):
    rows = phrase_texts()
    docs = spark.createDataFrame([(*r, 1, "x") for r in rows], SCHEMA).repartition(4)
    got = collocations.collocations(docs, longest, least, top)
    assert got.columns == ["lang", "rank", "phrase", "a", "l", "r", "n", "score"]
    expected = plain_collocations([r[1:] for r in rows], longest, least, top)
    assert len(expected) > 5
    assert sorted(map(tuple, got.collect())) == expected


def test_collocations_of_nothing(spark):
    docs = spark.createDataFrame([(1, "en", None, 1, "x"), (None, None, "one two", None, None)], SCHEMA)
    assert collocations.collocations(docs).count() == 0
    assert collocations.collocations(docs.limit(0)).count() == 0


def test_scores_beyond_64_bits(spark):
    rows = [(9_999_999_999_999, 9_999_999_999_999, 9_999_999_999_999), (4_000_000_000_001, 7_000_000_000_003, 9_000_000_000_007), (10, 11, 13)]
    found = spark.createDataFrame(rows, "a long, l long, r long").select("a", "l", "r", collocations.cut_score(F.col("a"), F.col("l"), F.col("r")))
    assert all(score == 10**6 * a * a // (left * right) for a, left, right, score in found.collect())


def plain_variants(texts, min_chars=5, least=3, ratio=2):
    n = Counter(w for t in texts for w in (r.translate(LOWER) for r in re.findall(r"[A-Za-zÀ-ÿ]+", t or "")) if len(w) >= min_chars)
    n = {w: c for w, c in n.items() if c >= least}

    def near(a, b):
        if len(a) > len(b):
            a, b = b, a
        if len(a) == len(b):
            return sum(x != y for x, y in zip(a, b, strict=True)) == 1
        return len(b) == len(a) + 1 and any(b[:i] + b[i + 1:] == a for i in range(len(b)))

    near_of = {w: [x for x in n if near(w, x)] for w in n}
    best = {w: min(found, key=lambda x: (-n[x], x)) for w, found in near_of.items() if found}
    form = {w: x for w, x in best.items() if n[x] >= ratio * n[w]}

    def root(w):
        return root(form[w]) if w in form else w
    return sorted((w, form.get(w), root(w), n[w], len(near_of[w]), n.get(form.get(w))) for w in n)


def misspelled_texts():
    """Made-up texts whose words are strewn with typing errors, chains of them included."""
    rng = random.Random(8)
    letters = "abcdeéñÿ"
    stems = ["".join(rng.choices(letters, k=rng.randint(4, 9))) for _ in range(25)] + ["aaaaa", "aaaaaa", "aaaaaaa", "ababab", "bababa"]
    texts = [None, "", "12 34", "word2word", "a" * 5_000, ("b" * 70 + " ") * 3,
             "cadena " * 40 + "cadna " * 12 + "caadna " * 4]
    for _ in range(150):
        words = []
        for _ in range(rng.randint(1, 40)):
            word = list(rng.choice(stems[:1 + int(30 * rng.random() ** 2)]))
            for _ in range(rng.choice([0, 0, 1, 1, 2])):
                at = rng.randrange(len(word))
                word[at:at + rng.randint(0, 1)] = rng.choice(["", rng.choice(letters)])
            words.append("".join(word))
        texts.append(rng.choice([" ", "-", "世"]).join(words).replace("b", rng.choice("bB")))
    return texts


@pytest.mark.parametrize("part_words", [2_048, 7])
def test_spelling_variants(spark, monkeypatch, part_words):
    monkeypatch.setattr(spelling, "PART_WORDS", part_words)
    texts = misspelled_texts()
    docs = spark.createDataFrame([(i, None, t, 1, "x") for i, t in enumerate(texts)], SCHEMA).repartition(3)
    got = sorted((tuple(r) for r in spelling.spelling_variants(docs).collect()), key=lambda r: r[0])
    expected = plain_variants(texts)
    assert got == expected
    assert any(r[1] is not None and r[2] != r[1] for r in expected)  # a chain of forms


def test_spelling_variants_of_nothing(spark):
    docs = spark.createDataFrame([(1, None, None, 1, "x"), (2, None, "!!", 1, "x")], SCHEMA)
    assert spelling.spelling_variants(docs).count() == 0
    assert spelling.spelling_variants(docs.limit(0)).count() == 0


def quality_rows(n=240):
    """Made-up texts: prose of common syllables is good, shouted menus are bad."""
    rng = random.Random(2)
    syllables = ["ta", "ren", "lo", "mis", "que", "ver", "sa", "on"]
    rows = []
    for i in range(n):
        words = ["".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(rng.randint(30, 300))]
        bad = i % 4 == 0
        rows.append((i, " | ".join(words).upper() if bad else " ".join(words) + ".", int(not bad)))
    return rows


def test_compression_scores_by_held_out_accuracy(spark):
    rows = quality_rows()
    docs = spark.createDataFrame([(i, None, t, 1, "x") for i, t, _ in rows], SCHEMA)
    labels = spark.createDataFrame([(i, q) for i, _, q in rows if i % 5], "doc_id long, quality int")
    model = compression.fit_compression(docs, labels)
    scores = {r[0]: r[1] for r in docs.select("doc_id", compression.compression_score(F.col("text"), model)).collect()}
    held_out = [(scores[i], q) for i, _, q in rows if i % 5 == 0]
    assert np.mean([(s >= 0.5) == q for s, q in held_out]) > 0.95


def test_compression_scores_odd_rows(spark):
    rows = quality_rows(60)
    docs = spark.createDataFrame([(i, None, t, 1, "x") for i, t, _ in rows] + [(1, None, "twice", 1, "x"), (None, None, "no id", 1, "x")], SCHEMA)
    labels = spark.createDataFrame([(i, q) for i, _, q in rows] + [(1, 0), (None, 1), (2, None), (999, 1)], "doc_id long, quality int")
    model = compression.fit_compression(docs, labels)
    empty, none, long = model.score(["", None, "ver " * 500_000])
    assert empty == none and 0 <= empty <= 1 and 0 <= long <= 1
    assert compression.fit_compression(docs, labels.limit(0)) == 0.5
    assert compression.fit_compression(docs.limit(0), labels) == 0.5
    assert compression.fit_compression(docs, labels.where("quality = 1")) == 1.0
    assert docs.limit(0).select(compression.compression_score(F.col("text"), model)).count() == 0
