"""Language, quality, boilerplate, near-duplicate and benchmark search, against plain versions."""

import itertools
import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from cabmeter.llm import decontamination, language, lines, quality, queries, shingles
from cabmeter.llm.components import connected_components

DOC = "doc_id long, text string, lang string, source string, n_chars long, lines string, site string"


def roots(nodes, links):
    """Smallest reachable node of each node."""
    low = {n: n for n in nodes}
    changed = True
    while changed:
        changed = False
        for a, b in links:
            m = min(low[a], low[b])
            if (low[a], low[b]) != (m, m):
                low[a] = low[b] = m
                changed = True
    return low


def made_up_texts(seed=7, n=120):
    """Random sentences with light and heavy edits of each other, copies, short, blank and null ones."""
    rng = random.Random(seed)
    words = [f"w{i}" for i in range(400)]
    texts = []
    for _ in range(n):
        if texts and rng.random() < 0.7:
            new = rng.choice(texts).split()
            for _ in range(rng.choice([0, 1, 1, 2, 4, 9])):
                if new:
                    new[rng.randrange(len(new))] = rng.choice(words)
        else:
            new = rng.choices(words, k=rng.choice([1, 3, 4, 7, 12, 40, 90, 300]))
        texts.append(" ".join(new))
    return [*texts, "", None, "  \n\t ", texts[0].upper()]


def test_components_of_paths_and_stars(spark):
    rng = random.Random(3)
    links = [(i, i + 1) for i in range(100, 160)] + [(7, i) for i in range(200, 260)]
    links += [(rng.randrange(300, 400), rng.randrange(300, 400)) for _ in range(60)]
    found = {r["node"]: r["component"] for r in connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    joined = {n for link in links if link[0] != link[1] for n in link}
    assert found == {n: low for n, low in roots({n for link in links for n in link}, links).items() if n in joined}
    assert connected_components(spark.createDataFrame([], "a long, b long")).count() == 0


@pytest.mark.parametrize("words, percent, task_bytes", [(4, 85, 1 << 24), (5, 80, 1 << 24), (5, 80, 600)])
def test_similar_groups_match_all_pairs(spark, monkeypatch, words, percent, task_bytes):
    monkeypatch.setattr(shingles, "TASK_BYTES", task_bytes)  # small: clusters are cut into bands and blocks
    texts = made_up_texts()
    sets = []
    for t in texts:
        w = (t or "").lower().split()
        sets.append({tuple(w[i:i + words]) for i in range(max(1, len(w) - words + 1))} if w else set())
    links = [(i, j) for i, j in itertools.combinations(range(len(texts)), 2)
             if sets[i] and sets[j] and 100 * len(sets[i] & sets[j]) >= percent * len(sets[i] | sets[j])]
    df = spark.createDataFrame(list(enumerate(texts)), "id long, text string")
    found = {r["key"]: (r["n_shingles"], r["component"]) for r in
             shingles.similar_groups(df, F.col("id"), F.col("text"), words, percent).collect()}
    low = roots(range(len(texts)), links)
    assert len(links) > 20
    assert found == {i: (len(s), low[i]) for i, s in enumerate(sets)}


def test_similar_sets_share_a_key_after_dropping_the_most_frequent():
    def kept(s):
        # Any ranking of keys may stand for their frequency, such as their own order.
        return {k for keys, drop in shingles.set_keys(s, classes) for k in np.sort(keys)[:len(keys) - drop].tolist()}

    rng = np.random.default_rng(5)
    classes = shingles.SizeClasses(80)
    for n in [1, 2, 5, 6, 9, 20, 77, 500, 3000] * 20:
        a = np.unique(rng.integers(0, 2**63, n).astype(np.uint64))
        change = int(n * 0.111)  # the most that leaves a similarity of 0.8
        b = np.unique(np.concatenate((a[rng.permutation(len(a))[change:]], rng.integers(0, 2**63, change).astype(np.uint64))))
        assert kept(a) & kept(b)


def test_language_of_held_out_documents(spark, sf_mid):
    docs = queries.read_table(spark, sf_mid, "documents").select("doc_id", "lang")
    found = queries.document_languages(spark, sf_mid).join(docs, "doc_id").filter("held_out")
    right, n = found.agg(F.sum((F.col("lang") == F.col("lang_pred")).cast("int")), F.count("*")).first()
    assert n > 200 and right / n > 0.98


def test_rare_languages_are_learnt_from_a_large_table(spark):
    rows = [(i, f"the cat {i} sat on the mat and looked at bird {i * i}", "x") for i in range(3000)]
    rows += [(5000 + i, "le chat est sur la table", "y") for i in range(3)]
    df = spark.createDataFrame(rows, "id long, text string, lang string")
    for bounds in ({"max_rows": 30}, {"max_grams": 40}):
        trees = language.train(df, F.col("lang"), F.col("text"), F.col("id"), **bounds)
        assert trees.languages == ["x", "y"]
        found = df.select("lang", language.identified(spark, trees, F.col("text"))["lang_pred"].alias("found"))
        assert found.filter("lang = 'y' and found = 'y'").count() == 3


def test_code_lengths_are_those_of_a_probability(spark):
    rows = [(i, t * 9, g) for i, (t, g) in enumerate([("the cat sat on the mat ", "x"), ("le chat est sur la table ", "y"), ("zz", None)])]
    df = spark.createDataFrame(rows, "id long, text string, lang string")
    trees = language.train(df, F.col("lang"), F.col("text"), F.col("id"), min_context=2)
    assert np.allclose(np.exp2(-trees.bits).sum(axis=1), 1, atol=1e-4)
    odd = spark.createDataFrame([("the cat",), ("sur la table",), (None,), ("",), ("12 34 !",)], "text string")
    found = [r[0] for r in odd.select(language.identified(spark, trees, F.col("text"))["lang_pred"]).collect()]
    assert found == ["x", "y", "und", "und", "und"]
    whole = trees.code_lengths(b"the cat sat " * 50)
    language_chunk, language.CHUNK = language.CHUNK, 7
    try:
        assert np.allclose(trees.code_lengths(b"the cat sat " * 50), whole, rtol=1e-4)
    finally:
        language.CHUNK = language_chunk
    none = language.train(df.limit(0), F.col("lang"), F.col("text"), F.col("id"))
    assert odd.select(language.identified(spark, none, F.col("text"))["lang_pred"]).distinct().collect() == [("und",)]


def test_quality_of_held_out_documents(spark, sf_mid):
    labels = queries.read_table(spark, sf_mid, "labels").select("doc_id", "quality")
    scored = queries.quality_scores(spark, sf_mid)
    assert scored.count() == queries.read_table(spark, sf_mid, "documents").count()
    right, n = scored.join(labels, "doc_id").filter("held_out").agg(
        F.sum((F.col("quality") == F.col("predicted")).cast("int")), F.count("*")).first()
    assert n > 50 and right / n > 0.95


def test_quality_model_learns_an_interaction():
    rng = np.random.default_rng(1)
    x = rng.random((4000, 3))
    y = ((x[:, 0] > 0.5) ^ (x[:, 1] > 0.5)).astype(float)
    model = quality.fit(x[:3000], y[:3000])
    assert ((model.score(x[3000:]) > 0.5) == y[3000:]).mean() > 0.9
    assert all(len(quality.describe(t)) == len(quality.FEATURES) for t in (None, b"", b" ", b"a", "é\n\n|".encode()))
    assert 0 <= quality.fit(x[:0], y[:0]).score(x[:1])[0] <= 1


def test_boilerplate_is_judged_by_site(spark):
    rows = [(i, f"menu\nbody {i} one\nbody {i} two\n", "en", "a.org", 1, "x", "y") for i in range(20)]
    rows += [(100 + i, f"menu\nother {i}\n\nmore {i}" if i < 2 else f"alone {i}", "en", "b.org", 1, "x", "y") for i in range(20)]
    rows += [(200 + i, "same page\nover and over", "en", "a.org", 1, None, None) for i in range(9)]  # copies count once
    rows += [(300, None, None, None, None, None, None), (301, "", None, None, 0, "", "")]
    df = spark.createDataFrame(rows, DOC)
    out = lines.drop_boilerplate(df, F.col("source"), "text", ratio=0.2, min_pages=3)
    assert out.columns == [*df.columns, "dropped_lines"]
    found = {r["doc_id"]: (r["text"], r["dropped_lines"]) for r in out.collect()}
    assert found == {r[0]: (r[1].replace("menu\n", ""), 1) if r[0] < 20 else (r[1], 0) for r in rows}


def test_boilerplate_matches_plain_counts(spark):
    rng = random.Random(5)
    rows = []
    for i in range(60):
        end = rng.choice(["\n", "\r\n"])
        own = [f"own line {i} {k} with words of its page" for k in range(6)]
        rows.append((i, rng.choice(["a", "b"]), end.join([*own[:3], "", *rng.sample(["menu", " terms\t", "login"], 2), *own[3:]])))
    df = spark.createDataFrame(rows, "id long, site string, text string")
    out = {r["id"]: r["text"] for r in lines.drop_boilerplate(df, F.col("site"), "text", ratio=0.6, min_pages=5).collect()}
    cut = 0
    for site in "ab":
        pages = {i: text.split("\n") for i, s, text in rows if s == site}
        count = Counter(line for page in pages.values() for line in {x.strip() for x in page})
        for i, page in pages.items():
            kept = [x for x in page if not x.strip() or count[x.strip()] <= 0.6 * len(pages)]
            cut += len(page) - len(kept)
            assert out[i] == "\n".join(kept)
    assert cut


def test_pages_of_mostly_boilerplate_are_cleaned_and_near_copies_kept(spark):
    rows = [(i, f"menu\nthe one long line of page {i}\nlegal note") for i in range(20)]
    rows += [(20 + i, f"menu\n{i}\nlegal note") for i in range(9)]
    rows += [(30, "menu"), (31, "legal note\nmenu")]
    passage = "\n".join(f"line {k} of a passage that nine pages copy" for k in range(8))
    rows += [(40 + i, f"menu\n{passage}\nedit {i}") for i in range(9)]
    df = spark.createDataFrame([(*r, "a.org") for r in rows], "id long, text string, site string")
    found = {r["id"]: (r["text"], r["dropped_lines"]) for r in lines.drop_boilerplate(df, F.col("site"), "text").collect()}
    want = {i: (f"the one long line of page {i}", 2) for i in range(20)} | {20 + i: (str(i), 2) for i in range(9)}
    want |= {30: ("", 1), 31: ("", 2)} | {40 + i: (f"{passage}\nedit {i}", 1) for i in range(9)}
    assert found == want


def test_leaked_items_are_found_in_place(spark):
    rng = random.Random(2)
    word = lambda: rng.choice("abcdefgh") + str(rng.randrange(500))
    items = [" ".join(word() for _ in range(n)) for n in (8, 20, 35, 60)]
    filler = [" ".join(word() for _ in range(50)) for _ in range(8)]
    changed = items[3].split()
    changed[30] = "new"
    texts = [f"{filler[0]} {items[0].upper()}, {filler[1]}", items[1], f"{filler[2]}\n{' '.join(changed)}", filler[3],
             " ".join(items[2].split()[:20]) + filler[4], None, "", "one two", f"{items[2]} {filler[5]} {items[1]}"]
    df = spark.createDataFrame(list(enumerate(texts)), "id long, text string")
    wanted = spark.createDataFrame([*enumerate(items), (8, None), (9, "one two"), (10, items[1])], "item long, text string")
    found = decontamination.leaked_items(df, F.col("id"), F.col("text"), wanted, F.col("item"), F.col("text"))
    rows = {(r["key"], r["item"]): (round(r["similarity"], 2), r["first_word"]) for r in found.collect()}
    assert set(rows) == {(0, 0), (1, 1), (1, 10), (2, 3), (8, 2), (8, 1), (8, 10)}
    assert rows[0, 0] == (1.0, 50) and rows[8, 1] == (1.0, 85) and 0.8 <= rows[2, 3][0] < 1 and rows[2, 3][1] == 50
    assert decontamination.leaked_items(df, F.col("id"), F.col("text"), wanted.limit(0), F.col("item"), F.col("text")).count() == 0


@pytest.mark.parametrize("items_a_pass", [20_000, 2])
def test_leaks_of_repeated_items_are_found(spark, monkeypatch, items_a_pass):
    monkeypatch.setattr(decontamination, "ITEMS_A_PASS", items_a_pass)
    item = [f"w{i}" for i in range(60)]
    leak = " ".join([*item[:30], "new", *item[31:]])
    wanted = [" ".join(item)] * 4 + [" ".join([*item[:40], *(f"v{n}x{i}" for i in range(20))]) for n in range(4)]
    found = decontamination.leaked_items(
        spark.createDataFrame([(1, f"before it {leak} and after")], "id long, text string"), F.col("id"), F.col("text"),
        spark.createDataFrame(list(enumerate(wanted)), "item long, text string"), F.col("item"), F.col("text"))
    assert {(r["item"], round(r["similarity"], 3), r["first_word"]) for r in found.collect()} == {(i, 0.836, 2) for i in range(4)}


@pytest.mark.parametrize("item", ["春天的早晨，孩子们沿着河边慢慢走回学校。", "เด็กเดินกลับบ้านริมแม่น้ำในตอนเช้า", "あさ、こどもがカワのそばをあるく。"])
def test_leaks_in_scripts_without_spaces_are_found(item):
    index = decontamination.ItemIndex.build([(1, item.encode())])
    start = len(decontamination.plain_words("前文 é".encode()))
    assert start == 3
    found = index.leaks(f"前文 é{item}後文也在這裡".encode(), 0.8)
    assert found[1][:2] == (1.0, start) and index.leaks("完全不同的一段文字在這裡寫著".encode(), 0.8) == {}


def test_many_copies_of_short_and_long_texts_are_compared_once(spark, monkeypatch):
    monkeypatch.setattr(shingles, "TASK_BYTES", 2000)
    compared = []
    long = " ".join(f"w{i}" for i in range(60))
    texts = ["page not found", "access denied", long, long.replace("w59", "x")] * 500
    rows = spark.createDataFrame(list(enumerate(texts)), "id long, text string").repartition(7)
    got = {r["key"]: r["component"] for r in shingles.similar_groups(rows, F.col("id"), F.col("text")).collect()}
    assert got == {i: min(i % 4, 2) for i in range(len(texts))}
    sizes = shingles.set_sizes(rows, 5, 80)
    monkeypatch.setattr(shingles, "similar_links", lambda df, sizes, *_: compared.append(sizes.count()) or df.selectExpr("id a", "id b"))
    shingles.similar_components(rows, sizes, 5, 80)
    assert compared == [4]


def test_leaks_of_many_items_are_looked_up_a_few_at_a_time(monkeypatch):
    rng = random.Random(8)
    items = [(i, " ".join(rng.choices("abcdefghijklmnopqrstuvwxyz", k=20)).encode()) for i in range(40)]
    text = b" ".join(text for _, text in items)
    index = decontamination.ItemIndex.build(items)
    whole = index.leaks(text, 0.8)
    assert set(whole) == set(range(40)) and all(found[0] == 1.0 for found in whole.values())
    monkeypatch.setattr(decontamination, "LOOKED_UP", 1)
    assert index.leaks(text, 0.8) == whole
