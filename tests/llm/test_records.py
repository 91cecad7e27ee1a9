"""Archives, packing, shards, vectors, conversations and the corpus pipeline."""

import hashlib
import itertools
import os
import random
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from cabmeter.llm import chat, packing, queries, sharding, vectors, warc

VOCABULARY = os.path.join(os.environ.get("TOKENIZER_DIR", ""), queries.VOCABULARY)


def test_archives_round_trip(spark, scratch_dir):
    # The first text is made up to look like the start of a record.
    texts = ["\r\n\r\nWARC/1.1\r\nWARC-Type: response\r\n\r\n" * 30, "é" * 5000, "", None, "x" * 99, "x" * 99, "y" * 100, "y" * 100, "y" * 100]
    rows = [(i, f"http://a.org/{i}\r\nX: y" if i else None, t) for i, t in enumerate(texts)] + [(None, "u", "t")]
    df = spark.createDataFrame(rows, "id long, url string, html string")
    path = f"{scratch_dir}/archives"
    warc.write_pages(df, F.col("id"), F.col("url"), F.col("html"), path, "2026-01-01T00:00:00Z", segment_bytes=700, per_archive=3)
    found = {r["record_id"]: r for r in warc.read_pages(spark, path).collect()}
    assert set(found) == {f"<urn:page:{i}>" for i in range(len(texts))}
    for i, text in enumerate(texts):
        row = found[f"<urn:page:{i}>"]
        if i in (7, 8):
            assert (row["record_type"], row["refers_to"], bytes(row["payload"])) == ("revisit", "<urn:page:6>", b"")
        else:
            assert (row["record_type"], row["refers_to"], bytes(row["payload"])) == ("response", None, (text or "").encode())


def test_rows_that_share_a_page_id_are_each_archived(spark, scratch_dir):
    short, long, other = "x" * 120, "long page " * 4000, "another text " * 20
    rows = [(7, short), (7, short), (8, long), (8, long), (8, short), (9, other), (9, long), (9, ""), (9, "")]
    spark.createDataFrame(rows, "page_id long, html string").withColumn("url", F.lit("u")).write.parquet(f"{scratch_dir}/pages.parquet")
    found = queries.archived_pages(spark, scratch_dir).collect()
    refers = {(8, short): 7, (9, long): 8}
    want = [(i, len(t), hashlib.sha256(t.encode()).hexdigest(), "revisit" if (i, t) in refers else "response", refers.get((i, t)))
            for i, t in rows]
    assert sorted(map(str, map(tuple, found))) == sorted(map(str, want))


def test_a_missing_segment_is_not_passed_over(spark):
    rows = [("a", "response", None, "d", 1, None, b"HTTP/1.1 200 OK\r\n\r\nab"), ("a", "continuation", None, None, 3, 24, b"ef")]
    assert warc.reassemble(spark.createDataFrame(rows, warc.RECORD)).first()["payload"] is None


def test_archived_pages_report_full_payloads(spark, odd_dir):
    pages = queries.read_table(spark, odd_dir, "pages").select("page_id", F.coalesce("html", F.lit("")).alias("html")).distinct()
    found = queries.archived_pages(spark, odd_dir)
    wrong = found.join(pages, "page_id").filter("payload_digest != sha2(html, 256) or payload_bytes != octet_length(html)")
    assert wrong.count() == 0 and found.select("page_id").distinct().count() == pages.select("page_id").distinct().count()


@pytest.mark.parametrize("block", [300, 10**6])
def test_packing_keeps_every_token_once(spark, block):
    from tokenizers import Tokenizer

    rng = random.Random(4)
    texts = [" ".join(rng.choices(["packing", "Élan", "x y", "it's", "12,5", "<|endoftext|>", "的"], k=rng.randrange(90))) for _ in range(60)]
    texts += [None, "", "\n\t  ", "long " * 900]
    df = spark.createDataFrame(list(enumerate(texts)), "id long, text string").coalesce(2)
    rows = packing.pack(df, F.col("id"), F.col("text"), VOCABULARY, 2, tiers=(16, 64, 256), per_step=4, block_tokens=block).collect()
    whole = Tokenizer.from_file(VOCABULARY)
    docs, sequences = defaultdict(list), defaultdict(list)
    for r in rows:
        docs[r["key"]].append((r["start"], packing.as_ids(r["ids"]).tolist()))
        sequences[r["sequence_id"]].append((r["offset"], r["length"]))
        assert len(r["ids"]) == 4 * r["length"] > 0
    for i, text in enumerate(texts):
        assert [t for _, ids in sorted(docs[i]) for t in ids] == [*whole.encode(text or "", add_special_tokens=False).ids, 2]
    for parts in sequences.values():
        total = 0
        for offset, length in sorted(parts):
            assert offset == total
            total += length
        assert total <= 256 and total & (total - 1) == 0


def test_shards_fit_their_limit(spark):
    rows = [(i % 300, 10) for i in range(900)] + [(5, 100)] * 9 + [(1000, 5000), (None, None)]
    df = spark.createDataFrame(rows, "id long, size long")
    found = sharding.assign_shards(df, F.col("id"), F.col("size"), limit=400).collect()
    assert len(found) == len(rows)
    shards = defaultdict(list)
    for r in found:
        shards[r["shard"]].append(r)
    for shard, held in shards.items():
        total = sum(r["bytes"] for r in held)
        assert {r["shard_bytes"] for r in held} == {total} and (total <= 400 or len(held) == 1)
        assert not any(other != shard and other.startswith(shard) for other in shards)
    assert {r["shard"] for r in sharding.assign_shards(df, F.col("id"), F.col("size")).collect()} == {""}
    assert sharding.assign_shards(df.limit(0), F.col("id"), F.col("size")).count() == 0


@pytest.mark.parametrize("tile", [7, 4096])
def test_similar_vectors_match_all_pairs(spark, monkeypatch, tile):
    monkeypatch.setattr(vectors, "TILE", tile)
    rng = np.random.default_rng(9)
    x = rng.normal(size=(80, 16))
    for i in range(20, 80):
        x[i] = x[rng.integers(0, i)] + rng.normal(size=16) * rng.choice([0, 0.1, 0.15, 0.2])
    rows = [(i, [float(v) for v in r * 10.0 ** (i % 9 - 4)], i % 2) for i, r in enumerate(x)]
    rows += [(80, None, 0), (81, [0.0] * 16, 0), (82, [float("nan")] * 16, 0), (83, [None] + [1.0] * 15, 0), (84, rows[0][1], None), (85, [], 1)]
    df = spark.createDataFrame(rows, "id long, v array<double>, label int")
    found = {r["key"]: (r["n_links"], r["component"]) for r in
             vectors.similar_vectors(df, F.col("id"), F.col("v"), F.col("label")).collect()}
    unit = x / np.linalg.norm(x, axis=1, keepdims=True)
    near = [(i, j) for i, j in itertools.combinations(range(80), 2) if i % 2 == j % 2 and unit[i] @ unit[j] >= 0.98]
    low = list(range(86))
    for _ in range(86):
        for i, j in near:
            low[i] = low[j] = min(low[i], low[j])
    assert len(near) > 10
    assert found == {i: (sum(i in pair for pair in near), low[i]) for i in range(86)}


def cheapest(roles):
    """Least cost of a legal conversation, by trying every labelling."""
    best = np.inf
    for labels in itertools.product(range(3), repeat=len(roles)):
        state, cost = chat.START, 0.0
        for role, to in zip(roles, labels):
            cost += chat.STEPS[role][state, to]
            state = to
        best = min(best, cost + chat.END[state])
    return best


def test_role_repair_is_cheapest_and_legal():
    for roles in itertools.product(range(4), repeat=4):
        state, cost = chat.START, 0.0
        for role, to in zip(roles, chat.best_roles(list(roles), chat.START, None)):
            cost += chat.STEPS[role][state, to]
            state = to
        assert cost + chat.END[state] == cheapest(roles)


def test_conversations_do_not_depend_on_partitions(spark):
    rng = random.Random(8)
    # Made-up turns; one conversation holds most of them.
    rows = [(rng.choice([1, 1, 1, 1, 2, 3, None]), i, rng.choice(["user", "assistant", "GPT", "system", "tool", None]), rng.choice([f"t{i}", "", None, "<|user|>"]))
            for i in range(200)]
    df = spark.createDataFrame(rows, "c long, t long, r string, x string")
    texts = []
    for n in (1, 9):
        found = chat.repair_conversations(df, F.col("c"), F.col("t"), F.col("r"), F.col("x"), partitions=n).collect()
        by = defaultdict(list)
        for r in sorted(found, key=lambda r: r["position"]):
            by[r["conversation"]].append(r)
        for turns in by.values():
            order = [r["role"] for r in turns if r["repair"] not in ("merged", "closed")]
            order = order[order[0] == "system":]
            assert order == ["user", "assistant"] * (len(order) // 2)
        assert sum(r["turn"] is not None for r in found) == len(rows)
        texts.append({c: len("".join(r["text"] for r in turns)) for c, turns in by.items()})
    assert set(texts[0]) == set(texts[1]) == {"1", "2", "3", None}
    empty = chat.repair_conversations(df.limit(0), F.col("c"), F.col("t"), F.col("r"), F.col("x"))
    assert empty.count() == 0


def test_pipeline_keeps_clean_documents(spark, odd_dir):
    corpus = pytest.importorskip("corpus_pipeline")
    docs = queries.read_table(spark, odd_dir, "documents")
    kept = docs
    for _, stage in corpus.STAGES[:-1]:
        kept = stage(spark, kept, odd_dir)
        assert kept.columns == docs.columns
    leaked = queries.leaked_benchmark_items(spark, odd_dir).select("doc_id").distinct()
    assert kept.join(leaked, "doc_id").count() == 0
    assert 0.75 * docs.count() < kept.count() < docs.count()


def test_pipeline_keeps_documents_where_no_language_is_named(spark):
    corpus = pytest.importorskip("corpus_pipeline")
    rows = [(1, "a clean text", None), (2, "noch ein Text", None), (3, "12 34 !", None), (4, None, None), (5, "", None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    kept = corpus.identify_language(spark, docs, "")
    assert sorted(map(tuple, kept.collect())) == rows[:2]
