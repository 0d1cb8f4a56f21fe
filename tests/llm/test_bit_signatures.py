"""SimHash groups against a comparison of all pairs."""

from __future__ import annotations

import random
import re

import numpy as np
import pytest
import xxhash

from parcelflow.llm import bit_signatures
from parcelflow.llm.bit_signatures import _verified, near_duplicates, simhash


def plain_simhash(text):
    lower = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", lower)
    shingles = [" ".join(words[i : i + 3]) for i in range(len(words) - 2)] or ([" ".join(words)] if words else [])
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def plain_groups(rows):
    """Smallest doc_id of each row's group, by comparing all pairs."""
    prints = [plain_simhash(t) for _, t in rows]
    group = list(range(len(rows)))

    def root(i):
        while group[i] != i:
            i = group[i]
        return i

    for i in range(len(rows)):
        for j in range(i):
            if (prints[i] ^ prints[j]).bit_count() <= 3:
                group[root(i)] = root(j)
    ids = {}
    for i, (doc_id, _) in enumerate(rows):
        ids.setdefault(root(i), []).append(doc_id)
    smallest = {r: min((d for d in members if d is not None), default=None) for r, members in ids.items()}
    return sorted(((d, f"{p:016x}", smallest[root(i)]) for i, ((d, _), p) in enumerate(zip(rows, prints))), key=str)


def made_up_rows():
    rng = random.Random(5)
    words = [f"w{i}" for i in range(400)] + ["É", "naïve", "ABC"]
    base = [[rng.choice(words) for _ in range(rng.choice([1, 2, 3, 40, 300]))] for _ in range(60)]
    texts = []
    for text in base:
        texts.append(text)
        for _ in range(rng.randrange(6)):
            copy = list(text)
            copy[rng.randrange(len(copy))] = rng.choice(words)
            texts.append(copy)
    texts = [rng.choice([" ", "\n", " \t "]).join(t) for t in texts]
    rows = [*enumerate(texts), (900, None), (901, ""), (902, " \n"), (None, texts[0]), (None, "only here once"), (3, texts[3])]
    rng.shuffle(rows)
    return rows


@pytest.mark.parametrize("longest", [4096, 8])
def test_same_as_all_pairs(spark, monkeypatch, longest):
    monkeypatch.setattr(bit_signatures, "_LONGEST_LIST", longest)
    rows = made_up_rows()
    docs = spark.createDataFrame([(i, t, 0, "x") for i, t in rows], "doc_id long, text string, fingerprint int, component string").repartition(5)
    assert sorted(map(tuple, near_duplicates(docs).collect()), key=str) == plain_groups(rows)


@pytest.mark.parametrize("short", [1, 4, 32])
def test_lists_of_any_length_connect_the_same(monkeypatch, short):
    monkeypatch.setattr(bit_signatures, "_SHORT_LIST", short)
    rng = random.Random(9)
    rows = sorted({(rng.randrange(20), rng.getrandbits(12)) for _ in range(400)})
    lists, prints = (np.array(c, t) for c, t in zip(zip(*rows), (np.int64, np.uint64)))

    def groups(links):
        group = {r: r for r in rows}
        for one, other in links:
            old, new = group[one], group[other]
            group = {r: new if g == old else g for r, g in group.items()}
        return {frozenset(r for r in rows if group[r] == g) for g in group.values()}

    near = [(x, y) for x in rows for y in rows if x[0] == y[0] and (x[1] ^ y[1]).bit_count() <= 3]
    found = {*zip(*(c.tolist() for c in _verified(lists, prints)))}
    assert groups(near) == groups([(x, y) for x, y in near if (x[1], y[1]) in found or (y[1], x[1]) in found])


def test_long_text_is_hashed_whole(monkeypatch):
    text = " ".join(f"word{random.Random(i).randrange(99991)}" for i in range(200_000))
    whole = simhash(text)
    monkeypatch.setattr(bit_signatures, "_CHUNK", 1000)
    assert simhash(text) == whole != simhash(text[: len(text) // 2])


def test_empty_table(spark):
    assert near_duplicates(spark.createDataFrame([], "doc_id long, text string")).count() == 0
