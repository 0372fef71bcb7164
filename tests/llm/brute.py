"""Plain versions of the text operators, and made-up documents to compare them on."""

from __future__ import annotations

import random
import re
import string
from collections import defaultdict

LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
WORD = re.compile(r"[^\x20\x09-\x0D]+")


def words(text):
    return WORD.findall(text or "")


def made_up_documents(n=120, seed=3):
    """Made-up texts: null, empty and very long ones, exact and near copies, shared lines and passages."""
    rng = random.Random(seed)
    vocabulary = ["".join(rng.choice("abcdéñ世") for _ in range(rng.randint(2, 6))) for _ in range(400)]
    passage = " ".join(rng.choices(vocabulary, k=30))
    base = rng.choices(vocabulary, k=90)
    texts = [None, "", " ", "\n\n", "one", "Two Words", passage, " ".join(rng.choices(vocabulary, k=30_000))]
    while len(texts) < n:
        kind = rng.randrange(5)
        if kind == 0:
            copy = list(base)
            for _ in range(rng.randint(0, 8)):
                copy[rng.randrange(len(copy))] = rng.choice(vocabulary)
            texts.append(" ".join(copy))
        elif kind == 1:
            texts.append(rng.choice(texts))
        elif kind == 2:
            texts.append(" ".join(rng.choices(vocabulary, k=rng.randint(1, 60))) + "\n" + passage.upper() + "\t\n" + passage)
        else:
            texts.append("\n".join(" ".join(rng.choices(vocabulary, k=rng.randint(1, 25))) for _ in range(rng.randint(1, 6))))
    return list(enumerate(texts))


def shared_lines(rows, min_chars=20, min_docs=3):
    key = lambda line: line.strip(" \t\n\x0b\x0c\r").translate(LOWER)
    holders = defaultdict(set)
    for i, text in rows:
        for line in (text or "").split("\n"):
            holders[key(line)].add(i)
    goes = lambda i, line: len(key(line)) >= min_chars and len(holders[key(line)]) >= min_docs and i != max(holders[key(line)])
    return {i: "\n".join(line for line in (text or "").split("\n") if not goes(i, line)) for i, text in rows}


def without_repeats(rows, span=20):
    seen, out = set(), {}
    for i, text in sorted(rows):
        found, gone = words(text), set()
        for at in range(len(found) - span + 1):
            window = tuple(found[at:at + span])
            if window in seen:
                gone.update(range(at, at + span))
            seen.add(window)
        out[i] = (len(found), len(gone), " ".join(w for at, w in enumerate(found) if at not in gone))
    return out


def grams(text, size):
    found = words((text or "").translate(LOWER))
    return {tuple(found[i:i + size]) for i in range(max(1, len(found) - size + 1))} if found else set()


def groups(rows, size, percent):
    sets = {i: grams(text, size) for i, text in rows}
    group = {i: i for i in sets}
    ids = sorted(sets)
    for a in ids:
        for b in ids:
            both = len(sets[a] & sets[b])
            if a < b and both and 100 * both >= percent * (len(sets[a]) + len(sets[b]) - both):
                old, new = max(group[a], group[b]), min(group[a], group[b])
                group = {i: new if g == old else g for i, g in group.items()}
    return group
