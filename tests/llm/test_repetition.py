"""Repeated runs, repeated passages and wording by source, against plain versions."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from cabmeter.llm import divergence, repeats
from cabmeter.llm.perfecthash import PerfectHash
from cabmeter.llm.periods import repeated_runs, runs_of
from cabmeter.llm.suffixes import WaveletTree, common_prefixes, suffix_array


def plain_runs(words: list) -> list[tuple[int, int, int]]:
    found = []
    for period in range(1, len(words) // 4 + 1):
        i = 0
        while i + period < len(words):
            start = i
            while i + period < len(words) and words[i] == words[i + period]:
                i += 1
            part = words[start:i + period]
            smaller = any(part[p:] == part[:-p] for p in range(1, period))
            if i > start and len(part) >= max(6, 4 * period) and not smaller:
                found.append((start, len(part), period))
            i = max(i, start + 1)
    return sorted(found, key=lambda r: (r[0], r[2]))


def repetitive_words(rng: random.Random) -> list[int]:
    words: list[int] = []
    while len(words) < rng.randint(0, 120):
        unit = [rng.randint(0, 2) for _ in range(rng.randint(1, 14))]
        words += (unit * rng.randint(1, 7))[:rng.randint(1, 90)]
    return words


def test_runs_match_plain_search():
    rng = random.Random(5)
    for _ in range(600):
        words = repetitive_words(rng)
        assert runs_of(np.array(words, np.int64)) == plain_runs(words)


def test_repeated_runs_of_odd_texts(spark):
    rows = [(1, "a b a b a b a b tail", "x"), (2, None, "x"), (3, " \n ", None), (4, "one two", "x"),
            (4, "one two", "x"), (None, "go " * 3000, "x"), (5, "c d " * 3 + "c", "x")]
    docs = spark.createDataFrame(rows, "key long, text string, runs string")
    got = sorted(repeated_runs(docs, F.col("key"), F.col("text")).collect(), key=str)
    by_key = {r["key"]: r for r in got}
    assert len(got) == len(rows)
    assert [tuple(r) for r in by_key[1]["runs"]] == [(0, 8, 2)] and by_key[1]["collapsed"] == "a b tail"
    assert by_key[2]["n_words"] == 0 and by_key[2]["strongest"] is None and by_key[3]["collapsed"] == ""
    assert tuple(by_key[None]["strongest"]) == (0, 3000, 1) and by_key[None]["collapsed"] == "go"
    assert by_key[5]["runs"] == []
    assert repeated_runs(docs.limit(0), F.col("key"), F.col("text")).count() == 0


def test_suffix_array_prefixes_and_wavelet_tree():
    rng = np.random.default_rng(2)
    parts = [np.append(rng.integers(10, 12, rng.integers(0, 60)), i) for i in range(8)]
    text = np.concatenate(parts)
    order = suffix_array(text)
    suffixes = [text[i:].tolist() for i in range(len(text))]
    assert order.tolist() == sorted(range(len(text)), key=suffixes.__getitem__)
    begins = np.cumsum([0, *map(len, parts[:-1])])
    shared = common_prefixes(text, order, begins)
    for slot in range(1, len(text)):
        a, b = suffixes[order[slot]], suffixes[order[slot - 1]]
        assert shared[slot] == next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), min(len(a), len(b)))
    tree = WaveletTree(order)
    low, high = rng.integers(0, len(text), (2, 200))
    low, high = np.minimum(low, high), np.maximum(low, high) + 1
    than = rng.integers(0, len(text), 200)
    assert tree.smaller(low, high, than).tolist() == [int((order[a:b] < x).sum()) for a, b, x in zip(low, high, than)]
    middle = (high - low) // 2
    assert tree.ranked(low, high, middle).tolist() == [sorted(order[a:b])[m] for a, b, m in zip(low, high, middle)]


def test_perfect_hash_numbers_its_keys_and_no_others():
    keys = [b"k%d" % i for i in range(5000)]
    table = PerfectHash(keys)
    assert sorted(table.numbers(keys).tolist()) == list(range(5000))
    assert set(table.numbers([b"x%d" % i for i in range(5000)]).tolist()) == {-1}
    assert PerfectHash([]).numbers([b"a"]).tolist() == [-1]


def plain_removal(texts: list[str | None]) -> Counter:
    data = [(t or "").encode() for t in texts]
    counts = Counter(d[i:i + repeats.LENGTH] for d in data for i in range(len(d) - repeats.LENGTH + 1))
    out: Counter = Counter()
    for d in data:
        drop = np.zeros(len(d), bool)
        for i in range(len(d) - repeats.LENGTH + 1):
            if counts[d[i:i + repeats.LENGTH]] > 1:
                drop[i:i + repeats.LENGTH] = True
        out[len(d), int(drop.sum()), bytes(np.frombuffer(d, np.uint8)[~drop])] += 1
    return out


@pytest.mark.parametrize("shard_bytes", [1 << 20, 500])
def test_removed_passages_match_plain_search(spark, monkeypatch, shard_bytes):
    monkeypatch.setattr(repeats, "SHARD_BYTES", shard_bytes)
    rng = random.Random(3)
    prose = ["".join(rng.choice("abcdé ") for _ in range(900)) for _ in range(6)]
    texts = [prose[0], prose[0], prose[1][:150], prose[1][:150], None, "", "z" * 700, "xy" * 300]
    for _ in range(40):
        a, b, cut = rng.choice(prose), rng.choice(prose), rng.randint(0, 700)
        texts.append(a[:rng.randint(0, 400)] + str(rng.random()) + b[cut:cut + rng.randint(150, 320)])
    rows = [(i % 30 or None, t, "x") for i, t in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc long, text string, version string").repartition(5)
    got = repeats.remove_repeats(docs, F.col("doc"), F.col("text")).collect()
    found = Counter((r["n_bytes"], sum(s["high"] - s["low"] for s in r["removed"]), bytes(r["kept"])) for r in got)
    assert found == plain_removal(texts)
    assert repeats.remove_repeats(docs.limit(0), F.col("doc"), F.col("text")).count() == 0


def plain_divergence(rows: list[tuple], min_docs: int, top: int) -> set[tuple]:
    frequency: dict[str, Counter] = defaultdict(Counter)
    groups: dict[tuple, Counter] = defaultdict(Counter)
    for lang, source, text in rows:
        terms = [re.sub("[A-Z]", lambda m: m[0].lower(), t)
                 for t in re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", text or "")]
        frequency[lang or ""].update(set(terms))
        groups[lang or "", source or ""].update(terms)
    out = set()
    for lang, found in frequency.items():
        kept = [t for t, n in found.items() if n >= min_docs]

        def shares(counts):
            total = sum(counts[t] for t in kept) + 5 * len(kept)
            return {t: 1 + 10**9 * (counts[t] + 5) // total for t in kept}

        own = {s: c for (g, s), c in groups.items() if g == lang}
        common = shares(sum(own.values(), Counter()))
        for source, counts in own.items():
            p = shares(counts)
            pairs = [(-sum(abs(p[t] - q[t]) for t in kept), o.encode(), o) for o, q in
                     ((o, shares(c)) for o, c in own.items()) if o != source]
            terms = [(common[t] - p[t], t.encode(), t) for t in kept if counts[t] and p[t] > common[t]]
            for part, values in (("pair", sorted(pairs)), ("term", sorted(terms)[:top])):
                out |= {(lang, source, part, item, -v, i + 1) for i, (v, _, item) in enumerate(values)}
    return out


def test_divergence_matches_plain_counts(spark, monkeypatch):
    monkeypatch.setattr(divergence, "SHARD_BYTES", 60)
    monkeypatch.setattr(divergence, "PASS_BYTES", 3000)
    monkeypatch.setattr(divergence, "BLOCK_BYTES", 1)
    rng = random.Random(4)
    words = ["Tax", "tax", "über", "Über", "cab-driver", "the", "fare2go", "ride", "zone", "street", "night"]
    rows = [(rng.choice(["en", "de", None, ""]), rng.choice(["a", "b", None, "ü"]),
             " ".join(rng.choice(words) for _ in range(rng.randint(0, 12)))) for _ in range(120)]
    rows += [("xx", "rare", "seldom"), ("xx", "other", None), rows[0], rows[0]]
    docs = spark.createDataFrame([(*r, 1) for r in rows], "lang string, source string, text string, block int")
    columns = F.col("lang"), F.col("source"), F.col("text")
    got = divergence.source_divergence(spark, docs, *columns, min_docs=9, top=3).collect()
    expected = plain_divergence(rows, 9, 3)
    assert len(got) == len(expected) and {tuple(r) for r in got} == expected
    assert divergence.source_divergence(spark, docs.limit(0), *columns).count() == 0
