"""Fingerprint groups, vector clusters and repeating stretches against plain versions of themselves."""

from __future__ import annotations

import collections
import hashlib
import itertools
import math
import random
import re

import numpy as np
import pytest
import xxhash

from huddle.llm import periodic_runs, pivot_clustering, queries, simhash


def by_id(df, key="doc_id"):
    return {r[key]: r for r in df.collect()}


def grouped(n, linked):
    first = list(range(n))
    for a, b in itertools.combinations(range(n), 2):
        if linked(a, b):
            low, high = sorted((first[a], first[b]))
            first = [low if f == high else f for f in first]
    return first


def plain_fingerprint(text):
    words = re.findall("[^\x20\x09-\x0d]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    runs = [" ".join(words[i : i + 4]) for i in range(max(len(words) - 3, 1))] if words else []
    hashes = [xxhash.xxh64_intdigest(r.encode(), 42) for r in runs]
    return sum(1 << b for b in range(64) if sum(h >> b & 1 for h in hashes) * 2 > len(hashes))


def test_fingerprint_groups_equal_all_pairs(spark):
    rng = random.Random(3)
    vocabulary = ["".join(rng.choices("aeioLmnéß", k=rng.randint(1, 6))) for _ in range(300)]
    texts = [None, "", " \n", "One", "one", "one two\x0bthree", "naïve — 日本語 “x” y z"]
    for i in range(90):
        words = rng.choices(vocabulary, k=rng.randint(40, 400)) if i % 3 == 0 else texts[-1].split()
        words[rng.randrange(len(words))] = "changed"
        texts.append(" ".join(words))
    texts.append(texts[-1].upper())
    prints = [plain_fingerprint(t) for t in texts]
    groups = grouped(len(texts), lambda a, b: (prints[a] ^ prints[b]).bit_count() <= 4)
    docs = spark.createDataFrame([(i, t, 1) for i, t in enumerate(texts)], "doc_id long, text string, print int")
    found = by_id(simhash.near_fingerprints(docs))
    assert {i: (r["fingerprint"] % 2**64, r["component_id"]) for i, r in found.items()} == {i: (prints[i], groups[i]) for i in range(len(texts))}
    assert len(set(groups)) < len(set(prints)) - 5
    assert simhash.near_fingerprints(docs.limit(0)).count() == 0


@pytest.mark.parametrize("crowded", [3, 2000])
def test_fingerprints_of_one_key_are_linked_as_by_all_pairs(crowded):
    rng = random.Random(4)
    prints = {0}
    while len(prints) < 300:
        prints.add(rng.choice(sorted(prints)[-40:]) ^ sum(1 << b for b in rng.sample(range(40), rng.randint(1, 6))))
    prints = np.array(sorted(prints), np.uint64)
    rng.shuffle(prints)
    expected = grouped(len(prints), lambda a, b: int(prints[a] ^ prints[b]).bit_count() <= 4)
    place = {int(p): i for i, p in enumerate(prints)}
    links = {(place[int(a)], place[int(b)]) for a, b in zip(*simhash.close_links(np.zeros(len(prints), np.int64), prints, 4, crowded), strict=True)}
    assert len(links) < len(prints)
    assert grouped(len(prints), lambda a, b: (a, b) in links or (b, a) in links) == expected


def test_blocks_find_every_close_pair():
    bits = np.uint64(1) << np.arange(64, dtype=np.uint64)
    masks = simhash.block_masks(4, bits)
    rng = random.Random(6)
    for _ in range(500):
        change = np.bitwise_or.reduce(bits[rng.sample(range(64), 4)])
        assert (masks & change == 0).any()


def plain_clusters(vectors, k, rounds):
    kept = {i: [math.floor(64 * x) for x in v] for i, v in vectors.items() if v and len(v) == 8 and all(x is not None and math.isfinite(x) for x in v)}
    order = sorted(kept, key=lambda i: hashlib.sha256(f"1:{i}".encode()).hexdigest())
    centroids = [kept[i] for i in order[:k]]

    def assign():
        return {i: min((sum((x - y) ** 2 for x, y in zip(v, c)), j) for j, c in enumerate(centroids)) for i, v in kept.items()}

    for _ in range(rounds):
        of = assign()
        for j in range(len(centroids)):
            own = [kept[i] for i in kept if of[i][1] == j]
            if own:
                centroids[j] = [sum(c) // len(own) for c in zip(*own)]
    return {i: (j, d) for i, (d, j) in assign().items()}, centroids


@pytest.mark.parametrize("size", [300, 5])
def test_clusters_equal_comparing_all_centroids(spark, size):
    rng = np.random.default_rng(size)
    rows = {i: [float(x) for x in np.round(rng.normal(i % 7, 1.5, 8), 1)] for i in range(size)}
    rows |= {1000: rows[0], 1001: None, 1002: [1.0], 1003: [None] + [1.0] * 7, 1004: [math.nan] * 8, 1005: [math.inf] + [0.0] * 7, 1006: [0.0] * 8}
    vectors = spark.createDataFrame([(i, v, "x") for i, v in rows.items()], "vec_id long, embedding array<double>, cluster string").repartition(3)
    expected, centroids = plain_clusters(rows, 16, 3)
    found, found_centroids = pivot_clustering.cluster_vectors(vectors, components=8)
    assert {i: (r["cluster"], r["distance"]) for i, r in by_id(found, "vec_id").items()} == expected
    assert found_centroids == centroids
    nothing, none = pivot_clustering.cluster_vectors(vectors.limit(0), components=8)
    assert nothing.count() == 0 and none == [] and nothing.columns == found.columns


def plain_runs(words, shortest):
    runs = {}
    for q in range(1, len(words) // 2 + 1):
        i = 0
        while i < len(words) - q:
            j = i
            while j < len(words) - q and words[j] == words[j + q]:
                j += 1
            if j + q - i >= max(shortest, 2 * q):
                runs.setdefault((i, j + q - i), q)  # the smallest period comes first
            i = j + 1
    return sorted((start, length, q) for (start, length), q in runs.items())


def random_repeats(rng):
    words = []
    while len(words) < 60:
        part = [rng.choice("abcd"[: rng.randint(1, 4)]) for _ in range(rng.randint(1, 12))]
        words += (part * rng.randint(1, 5))[: rng.randint(1, 40)]
    return words


def test_runs_equal_a_plain_search():
    rng = random.Random(7)
    for shortest in (2, 5, 12):
        for _ in range(120):
            words = random_repeats(rng)
            found = periodic_runs.find_runs(np.array([ord(w) for w in words]), shortest)
            assert sorted(map(tuple, found.tolist())) == sorted((s, n, q) for s, n, q in plain_runs(words, shortest))


def test_texts_lose_all_but_the_first_period(spark):
    rng = random.Random(8)
    texts = [" ".join(random_repeats(rng) if i % 2 else [f"w{rng.random()}" for _ in range(50)] + random_repeats(rng)) for i in range(40)]
    texts += [None, "", " \n", "one", "na " * 11, "na\t" * 12, "x y z " * 400]
    docs = spark.createDataFrame([(i, t, 5) for i, t in enumerate(texts)], "doc_id long, text string, runs int").repartition(2)
    found, digests = by_id(periodic_runs.periodic_runs(docs)), by_id(queries.repeated_stretches(docs))
    for i, text in enumerate(texts):
        words = (text or "").split()
        runs = sorted(plain_runs(words, 12), key=lambda r: (r[0], r[2]))
        gone = {k for start, length, q in runs for k in range(start + q, start + length)}
        left = " ".join(w for k, w in enumerate(words) if k not in gone)
        assert [tuple(r) for r in found[i]["runs"]] == runs and found[i]["text"] == left
        start, length, q = min(runs, key=lambda r: (-r[1], r[0], r[2]), default=(None,) * 3)
        exponent = 1000 * length // q if runs else None
        lines = "".join(f"{s},{n},{p}\n" for s, n, p in runs)
        assert tuple(digests[i]) == (i, len(runs), start, length, q, exponent, *(hashlib.sha256(x.encode()).hexdigest() for x in (lines, left)))
    assert collections.Counter(bool(r["runs"]) for r in found.values())[True] > 20
    assert periodic_runs.periodic_runs(docs.limit(0)).count() == 0
