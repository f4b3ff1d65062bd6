"""The corpus pipeline's stages on made-up documents."""

import random

import pytest

import corpus_pipeline
from tests.llm.test_documents import shingle_set

SCHEMA = "doc_id long, text string, source string, size string, target string, copies string"
STAGES = dict(corpus_pipeline.STAGES)


@pytest.fixture()
def rows():
    draw = random.Random(4)
    texts = [" ".join(draw.choice("abcdefghijk") * draw.randint(1, 4) for _ in range(60))
             for _ in range(90)]
    texts += texts[:30] + [None, "", " "]
    return [(i, t, ["wide", "small", "blank"][i % 2 if t and t.strip() else 2], "s", "t", "c")
            for i, t in enumerate(texts)]


def test_near_copies_leave_one_of_each(spark, rows):
    kept = STAGES["near_duplicates"](spark, spark.createDataFrame(rows, SCHEMA), "")
    assert sorted(map(tuple, kept.collect())) == sorted(
        r for r in rows if not 90 <= r[0] < 120)
    assert all(len(shingle_set(r[1], 5)) > 1 for r in rows[:90])


def test_mix_returns_the_documents_columns(spark, rows):
    """One source is at three times its size, one is sampled, and one has no words."""
    rows = [(i, t, "small" if s == "small" and i < 8 else "wide" if s != "blank" else s, *rest)
            for i, t, s, *rest in rows]
    mixed = STAGES["source_mix"](spark, spark.createDataFrame(rows, SCHEMA), "")
    got = sorted(map(tuple, mixed.collect()))
    assert mixed.columns == ["doc_id", "text", "source", "size", "target", "copies"]
    assert set(got) <= set(rows)
    small = [r for r in rows if r[2] == "small"]
    assert all(got.count(r) == 3 for r in small)
    assert not [r for r in got if r[2] == "blank"]


def test_encoded_documents(spark, rows, vocabulary):
    encoded = STAGES["sentencepiece"](spark, spark.createDataFrame(rows, SCHEMA), "").collect()
    assert {r.doc_id for r in encoded} == {r[0] for r in rows}
    assert all((r.n_pieces > 0) == bool(rows[r.doc_id][1]) for r in encoded)
