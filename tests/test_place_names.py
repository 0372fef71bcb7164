"""Names found in texts, against known answers and a search at every position."""

from __future__ import annotations

import random
import re

from rentlake.operators import place_names


def found(spark, texts, names):
    rows = spark.createDataFrame(list(enumerate(texts)), "k bigint, text string")
    pairs = place_names.names_in_texts(rows, ["k"], spark.createDataFrame([(n,) for n in names], "barrio string")).collect()
    result = [[] for _ in texts]
    for r in pairs:
        result[r.k].append(r.name)
    return [sorted(r) for r in result]


def test_known_questions(spark):
    """Made-up questions to the assistant."""
    names = ["Villa", "Villa Del Mar", "El Trébol", "Santa Inés-Norte", "La (Vieja)", "...", "7", None]
    texts = {"¿Cuánto cuesta en VILLA \n del Mar?": ["Villa Del Mar"], "villa del marisco": ["Villa"], "Villa del mar o villa": ["Villa", "Villa Del Mar"],
             "el trebol": [], "(EL TRÉBOL)": ["El Trébol"], "santa inés-norte2": [], "xsanta inés-norte": [], "Santa Inés-Norte, Santa Inés-Norte": ["Santa Inés-Norte"],
             "en la (vieja)": ["La (Vieja)"], "la (vieja)s": [], "": [], "calle 7... 17": ["7"], "...": []}
    assert found(spark, list(texts), names) == list(texts.values())


def test_against_every_position(spark):
    rng = random.Random(4)

    def phrase(n):
        return "".join(rng.choice(["a", "b", "É", " ", "-", "a "]) for _ in range(n))

    names = sorted({phrase(rng.randint(1, 5)).strip() for _ in range(40)} - {""})
    texts = [phrase(rng.randint(0, 25)) for _ in range(150)]

    def plain(s):
        return re.sub(r"\s+", " ", s.strip().lower())

    expected = []
    for text in map(plain, texts):
        hits = [(i, i + len(plain(n)), n) for n in names if any(map(str.isalnum, n)) for i in range(len(text)) if text.startswith(plain(n), i)
                and not text[max(i - 1, 0):i].isalnum() and not text[i + len(plain(n)):][:1].isalnum()]
        expected.append(sorted({n for i, e, n in hits if not any(a <= i and b >= e and b - a > e - i for a, b, _ in hits)}))
    assert found(spark, texts, names) == expected
