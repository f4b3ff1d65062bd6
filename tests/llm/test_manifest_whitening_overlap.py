"""Manifests, whitening and benchmark passages against brute force on made-up rows."""

import hashlib
import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from temblor.llm import decontamination, merkle_manifest, whitening

DOCS = "doc_id long, source string, text string, root string, pos string"


def sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


def plain_tree(nodes):
    """Root and, per leaf, the digests left and right of its way up."""
    ways, held = [[] for _ in nodes], [[i] for i in range(len(nodes))]
    while len(nodes) > 1:
        runs = [range(k, min(k + 3, len(nodes))) for k in range(0, len(nodes), 3)]
        for run in runs:
            for i in run:
                beside = "".join(nodes[run[0]:i]), "".join(nodes[i + 1:run[-1] + 1])
                for leaf in held[i]:
                    ways[leaf].append(beside)
        nodes = [sha("".join(nodes[i] for i in run)) for run in runs]
        held = [sum((held[i] for i in run), []) for run in runs]
    return nodes[0], ways


@pytest.mark.parametrize("most", [0, 20_000])  # joins by shuffle, and by broadcast
def test_every_row_is_proven(spark, monkeypatch, most):
    monkeypatch.setattr(merkle_manifest, "MOST_BROADCAST", most)
    sizes = {None: 5, "": 1, "top": 4, "a": 28, "ä": 3, "b": 2}
    rows = [(i, s, None if i % 5 == 0 else "long " * 30_000 if i == 7 else f"x{i}\n", "r", "p")
            for i, s in enumerate(s for s, n in sizes.items() for _ in range(n))]
    rows += [(None, "b", "no id", "r", "p"), rows[-1]]  # a null key and a repeated row
    df = spark.createDataFrame(rows, DOCS).repartition(5)
    leaf = merkle_manifest.row_digest(F.col("doc_id"), F.col("source"), F.col("text"))
    got = merkle_manifest.prove(df, F.col("source"), F.col("doc_id"), leaf)
    got = got.withColumn("folded", merkle_manifest.fold(F.col("leaf"), F.col("proof"))).collect()

    def plain_leaf(row):
        return sha("".join("-" if v is None else f"{len(str(v).encode())}:{v}" for v in row[:3]))

    trees = {s: plain_tree([plain_leaf(r) for r in sorted(
        (r for r in rows if r[1] == s), key=lambda r: (r[0] is not None, r[0] or 0))])
        for s in sorted(sizes, key=lambda s: (s is not None, (s or "").encode()))}
    root, tops = plain_tree([t[0] for t in trees.values()])
    want = sorted((trees[s][0], way + top) for s, top in zip(trees, tops) for way in trees[s][1])
    assert len(got) == len(rows) and {r.pos for r in got} == {"p"}
    assert sorted(r.leaf for r in got) == sorted(map(plain_leaf, rows))
    assert {r.root for r in got} == {r.folded for r in got} == {root}
    assert want == sorted((r.subroot, [(bytes(a).hex(), bytes(b).hex()) for a, b in r.proof])
                          for r in got)
    empty = merkle_manifest.prove(df.limit(0), F.col("source"), F.col("doc_id"), leaf)
    assert empty.count() == 0


def test_a_changed_row_leads_elsewhere(spark):
    df = spark.createDataFrame([(1, "one"), (2, "two")], "id long, text string")
    text = F.col("text")
    got = merkle_manifest.prove(df, F.lit("all"), F.col("id"), merkle_manifest.row_digest(text))
    changed = merkle_manifest.row_digest(F.concat(text, F.lit(" ")))
    folded = got.select("root", merkle_manifest.fold(changed, F.col("proof")).alias("f")).collect()
    assert all(r.f != r.root for r in folded)


def test_whitening_equals_an_eigendecomposition(spark):
    draw = np.random.default_rng(3)
    made = np.floor(draw.normal(size=(400, 6)) @ np.diag([90, 40, 20, 9, 5, 2.0])) + 1_000_000
    made[:, 5] = made[:, 0] - made[:, 1]  # one direction holds nothing of its own
    rows = [(i, v.tolist(), "clash") for i, v in enumerate(made)]
    rows += [(900, rows[0][1], "clash")] * 3  # copies count once
    odd = [None, [], [1.0], [None] * 6, [float("nan")] * 6, [1.0, float("inf"), 0.0, 0.0, 0.0, 0.0]]
    df = spark.createDataFrame(rows + [(1000 + i, v, "") for i, v in enumerate(odd)],
                               "id long, v array<double>, whitened string")
    model = whitening.fit(df, F.col("v"))
    distinct = np.unique(made, axis=0)
    centred = distinct - distinct.mean(axis=0)
    values, vectors = np.linalg.eigh(centred.T @ centred / len(distinct))
    values, vectors = values[::-1][:5], vectors[:, ::-1][:, :5]
    assert model.n == len(distinct)
    assert model.variances == pytest.approx(values, rel=1e-9)
    got = {r.id: r.whitened for r in
           whitening.add_whitened(df, F.col("v"), model, 4).collect()}
    assert all(got[1000 + i] is None for i in range(len(odd)))
    want = (made - distinct.mean(axis=0)) @ vectors[:, :4] / np.sqrt(values[:4])
    have = np.array([got[i] for i in range(400)])
    assert have * np.sign((have * want).sum(axis=0)) == pytest.approx(want, abs=1e-7)
    assert whitening.identity_error(df, F.col("v"), model, 4) < 1e-10


def test_whitening_without_variance(spark):
    df = spark.createDataFrame([(1, [1.0, 2.0]), (2, [1.0, 2.0])], "id long, v array<double>")
    model = whitening.fit(df, F.col("v"))
    assert len(model.variances) == 0
    assert [r.whitened for r in whitening.add_whitened(df, F.col("v"), model, 2).collect()] \
        == [[], []]
    assert whitening.fit(df.limit(0), F.col("v")) is None


def plain_overlap(texts, items):
    def words(text):
        text = "".join(c.lower() if c.isascii() else c for c in text or "")
        return re.findall("[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", text)

    found = []
    for text in texts:
        w, hit, ids = words(text), set(), set()
        for item, item_text in items:
            v = words(item_text)
            n = min(10, len(v))
            for k in range(len(v) - n + 1 if v else 0):
                for i in range(len(w) - n + 1):
                    if w[i:i + n] == v[k:k + n]:
                        hit |= set(range(i, i + n))
                        ids.add(item)
        found.append((len(w), len(hit), sorted(i for i in ids if i is not None)))
    return found


@pytest.mark.parametrize("most", [0, 200_000])
def test_benchmark_passages_equal_all_comparisons(spark, monkeypatch, most):
    monkeypatch.setattr(decontamination, "MOST_BROADCAST", most)
    draw = random.Random(8)
    some = ["Été", "the", "a", "B", "c4", "été", "x_y", "Zoë", "n"]
    items = [(i, " ".join(draw.choice(some) for _ in range(draw.choice([11, 14, 30]))))
             for i in range(12)]
    items += [(20, "Short item, here"), (21, "seven words that only this item has"), (22, ""),
              (23, None), (None, " ".join(["again"] * 12)), (24, items[0][1]), (25, "!? -")]
    texts = [None, "", "...", "short ITEM here", "so short item, here: short item here", "item here"]
    for _ in range(60):
        text = [draw.choice(some) for _ in range(draw.randrange(30))]
        passage = draw.choice(items)[1] or ""
        words = passage.split()
        a = draw.randrange(len(words) + 1)
        texts.append(" ".join(text + words[a:a + draw.randrange(8, 20)] + text[::-1]))
    texts += ["again " * 5_000, texts[-1], texts[-1]]
    ids = [*range(len(texts) - 2), None, 5]  # a null id, and one that two different texts share
    docs = spark.createDataFrame(list(zip(ids, texts)), "doc_id long, text string")
    bench = spark.createDataFrame(items, "item_id long, text string")
    got = decontamination.find_benchmark(docs, bench).collect()
    want = [(i, *found) for i, found in zip(ids, plain_overlap(texts, items))]
    assert sorted(map(repr, want)) == sorted(repr((r.id, r.n_words, r.n_hit, r["items"]))
                                             for r in got)
    none = decontamination.find_benchmark(docs, bench.limit(0)).collect()
    assert len(none) == len(texts) and not any(r.n_hit or r["items"] for r in none)
    assert decontamination.find_benchmark(docs.limit(0), bench).count() == 0
