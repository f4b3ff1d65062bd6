"""Operators over documents against brute force on made-up texts."""

import math
import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from temblor.llm import fingerprints, mixing, near_duplicates, toxicity

SCHEMA = "doc_id long, text string, source string, size string, component string"


def documents(spark, n=120, seed=1):
    """Texts of few words, with exact copies, near copies, a large group, nulls and blanks."""
    draw = random.Random(seed)
    vocabulary = [f"w{i}" for i in range(60)]
    rows = [None, "", " \n", "w1", "W1", "w1 w2"]
    for _ in range(n):
        words = [draw.choice(vocabulary) for _ in range(draw.randint(1, 60))]
        rows.append(" ".join(words))
        for _ in range(draw.choice([0, 0, 1, 3])):
            words[draw.randrange(len(words))] = "edit"
            rows.append(" ".join(words))
    rows += [rows[-1]] * 40
    made = [(i, t, [None, "a", "b", "c"][i % 4], "clash", "clash") for i, t in enumerate(rows)]
    return made, spark.createDataFrame(made, SCHEMA)


def shingle_set(text, n):
    words = (text or "").lower().split()
    return {tuple(words[i:i + n]) for i in range(max(len(words) - n, 0) + 1)} if words else set()


@pytest.mark.parametrize("words", [2, 5])
def test_near_duplicates_equal_all_pairs(spark, words, monkeypatch):
    monkeypatch.setattr(near_duplicates, "BLOCK_SHINGLES", 100)  # so that groups span blocks
    rows, df = documents(spark)
    sets = {i: shingle_set(t, words) for i, t, *_ in rows}
    label = {i: i for i in sets}
    linked = [(a, b) for a in sets for b in sets if a < b and sets[a] and
              100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b])]
    for _ in sets:
        for a, b in linked:
            label[a] = label[b] = min(label[a], label[b])
    found = near_duplicates.near_duplicate_groups(df, words=words).collect()
    assert {r.id: (r.n_shingles, r.component_id) for r in found} == \
        {i: (len(s), label[i]) for i, s in sets.items()}
    assert near_duplicates.near_duplicate_groups(df.limit(0)).count() == 0


def test_fingerprints_estimate_and_merge(spark):
    rows, df = documents(spark)
    one = df.select("doc_id", fingerprints.fingerprint(F.col("text"), 2).alias("f"))
    pairs = one.join(one.select(F.col("doc_id").alias("b"), F.col("f").alias("g")),
                     F.col("b") == F.col("doc_id") + 1)
    got = pairs.select("doc_id", fingerprints.resemblance(F.col("f"), F.col("g")).alias("r"),
                       fingerprints.containment(F.col("f"), F.col("g")).alias("c"),
                       fingerprints.distinct_shingles(F.col("f")).alias("n")).collect()
    exact = {i: {tuple(s) for s in zip((t or "").split(), (t or "").split()[1:])}
             or {*(t or "").split()} for i, t, *_ in rows}
    for r in got:
        a, b = exact[r.doc_id], exact[r.doc_id + 1]
        assert r.n == len(a)
        assert r.r == pytest.approx(len(a & b) / len(a | b) if a | b else 1)
        assert r.c == pytest.approx(len(a & b) / len(a) if a else 1)
    parts = spark.createDataFrame([(1, " ".join(map(str, range(k, k + 2000)))) for k in
                                   range(0, 20000, 1000)] + [(2, None)], "doc int, text string")
    merged = fingerprints.merge_parts(parts.withColumn(
        "fingerprint", fingerprints.fingerprint(F.col("text"))), "doc")
    sizes = {r.doc: r.n for r in merged.select(
        "doc", fingerprints.distinct_shingles(F.col("fingerprint")).alias("n")).collect()}
    assert sizes[2] == 0 and sizes[1] == pytest.approx(20996, rel=0.3)


def test_mix_reaches_its_targets_and_repeats_itself(spark):
    _, df = documents(spark, 400)
    words = mixing.word_count(F.col("text"))
    sizes = df.groupBy("source").agg(F.sum(words).alias("source_size")).withColumn(
        "weight", F.when(F.col("source") == "a", 9).when(F.col("source") == "b", 2).otherwise(1))
    targets = mixing.source_targets(sizes)
    runs = [sorted(map(tuple, mixing.mix(d, targets, words, [F.col("doc_id")]).select(
        "doc_id", "source", "size", "copies", "target").collect()), key=lambda r: r[0])
        for d in (df, df.repartition(7))]
    assert runs[0] == runs[1] and len(runs[0]) == df.count()
    taken, aims = Counter(), {}
    for _, source, size, copies, target in runs[0]:
        assert 0 <= copies <= 3
        taken[source] += copies * size
        aims[source] = target
    total = sum(r[2] for r in runs[0])
    assert sum(aims.values()) == pytest.approx(total)
    assert all(abs(taken[s] - aims[s]) <= 60 for s in aims)
    none = df.limit(0)
    empty = mixing.source_targets(sizes.limit(0))
    assert mixing.mix(none, empty, words, [F.col("doc_id")]).count() == 0


def test_one_long_document_does_not_end_a_sample(spark):
    docs = spark.range(40 * 301).select(
        F.col("id").alias("doc_id"), (F.col("id") % 40).cast("string").alias("source"),
        F.when(F.col("id") < 40, 12_000).otherwise(50 + F.col("id") % 101).alias("words"))
    targets = docs.groupBy("source").agg(F.sum("words").alias("source_size")).withColumn(
        "target", F.col("source_size") / 2)
    taken = mixing.mix(docs, targets, F.col("words"), [F.col("doc_id")]).groupBy("source").agg(
        F.sum(F.col("copies") * F.col("size")).alias("taken"), F.first("target").alias("target"))
    off = [abs(r.taken - r.target) for r in taken.collect()]
    assert len(off) == 40 and max(off) <= 50


def test_toxicity_is_learnt_from_words(spark):
    draw = random.Random(5)
    rows = []
    for i in range(1500):
        words = [f"w{draw.randrange(300)}" for _ in range(40)]
        toxic = i % 5 == 0
        if toxic:  # made-up marks of toxic texts
            words[7] = draw.choice(["badword", "Badword!", "worseword"])
        rows.append((i, " ".join(words), int(toxic)))
    rows += [(9001, None, None), (9002, "", None)]
    df = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    known, new = df.where("doc_id < 1000"), df.where("doc_id >= 1000")
    model = toxicity.train(known.drop("toxic"), known.select("doc_id", "toxic"))
    scores = {r.doc_id: (r.toxic, r.toxicity) for r in toxicity.add_score(new, model).collect()}
    assert scores[9001][1] == scores[9002][1] < 0.7
    right = [t == (s >= 0.7) for t, s in scores.values() if t is not None]
    assert sum(right) / len(right) > 0.97
    blank = toxicity.train(known.limit(0), known.limit(0))
    assert {r.toxicity for r in toxicity.add_score(new, blank).collect()} == {0.5}


def test_mix_of_sources_at_their_limit_and_without_words(spark):
    words = {"full": [5, 7, 0, 9], "empty": [0, 0], None: [10] * 40}
    rows = [(i, s, n) for i, (s, n) in enumerate((s, n) for s, ns in words.items() for n in ns)]
    docs = spark.createDataFrame(rows, "doc_id long, source string, words long")
    sizes = docs.groupBy("source").agg(F.sum("words").alias("source_size"))
    targets = mixing.source_targets(sizes.withColumn("weight", F.lit(1)))
    got = mixing.mix(docs, targets, F.col("words"), [F.col("doc_id")]).collect()
    assert len(got) == len(rows)
    assert {r.target for r in got if r.source == "full"} == {63.0}
    assert all(r.copies == 3 for r in got if r.source == "full")
    assert sum(r.copies * r.size for r in got if r.source is None) == pytest.approx(358, abs=10)
