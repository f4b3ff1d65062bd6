"""Page text, chat formatting and similar vectors on made-up rows."""

import time

import numpy as np
import pytest
from pyspark.sql import functions as F

from temblor.llm import chat, similar_vectors
from temblor.llm.page_text import extract_text, read_blocks, text_within

PAGE = """<html><body class="has-sidebar"><header><h1>Site</h1></header>
<div class="cookie-notice">We use cookies</div><div id="content"><article class="post p{n}">
<header><h1>Title &amp; more</h1></header><p>One <a href="x>y">two</a>
three<br>four<div class="share">Share</div><ul><li>a<li>b</ul>{body}<footer>tags</footer></article>
<section id="comments"><p>A long comment by a reader, quite long indeed</p></section></div>
<div class="sidebar">Other</div><script>var a = "</p>";</script><footer>End</footer>"""


def test_page_text(spark):
    pages = [(i, "http://a.example/x", PAGE.format(n=i, body="<p>" + "Running text. " * 20)) for i in
             range(5)] + [(7, "http://a.example/y", PAGE.format(n=7, body="")), (8, None, None),
                          (9, "http://b.example", ""), (10, "http://b.example", "plain < text")]
    df = spark.createDataFrame(pages, "page_id long, url string, html string")
    got = {r.page_id: r.text for r in extract_text(df.withColumn("text", F.lit(1))).collect()}
    start = ["Title & more", "One two three four", "a", "b"]
    assert got[7].split("\n") == start
    assert got[0].split("\n") == [*start, ("Running text. " * 20).strip()]
    assert (got[8], got[9], got[10]) == ("", "", "plain < text")
    assert extract_text(df.limit(0)).count() == 0


def test_pages_of_a_rarer_template_keep_their_article(spark):
    usual = "<body><article><p>" + "Usual text. " * 30 + "</p></article>"
    story, cards = "Rare story. " * 30, "<article><a href=x>Card</a></article>" * 3
    rare = f"<body><div class=story><p>{story}</p></div>"
    short = "<body><article>Short article</article><div class=legal>" + "Legal. " * 40 + \
        "</div><div><a href=x>" + "Link " * 40 + "</a></div>"
    pages = [*[usual] * 5, f"{rare}<aside>{cards}</aside>", rare + cards, short]
    df = spark.createDataFrame([(i, "http://a.example", p) for i, p in enumerate(pages)],
                               "page_id long, url string, html string")
    got = {r.page_id: r.text for r in extract_text(df).collect()}
    assert got[0] == ("Usual text. " * 30).strip()
    assert got[5] == got[6] == story.strip()
    assert "Short article" in got[7]


@pytest.mark.parametrize(
    "name", ["site right-sidebar", "header-fixed", "menu-open", "comments-open"])
@pytest.mark.parametrize("tag", ["article", "main", "div"])
def test_wrappers_named_after_an_aside_keep_their_text(name, tag):
    page = f"""<body><div id=page class="{name}"><div class=menu>Home</div><{tag}><h1>Title</h1>
        <p>A short story</p></{tag}><div class=sidebar>Other</div></div>"""
    assert text_within(read_blocks(page), None) == "Title\nA short story"


def test_long_comments_and_notices_are_not_the_article():
    note = "Long words of others. " * 20
    page = f"""<body><div class=cookie-notice>{note}</div><article><p>A short story</p></article>
        <div class=sidebar>A sidebar longer than it</div><div class=ad>{note}</div>
        <div id=comments><article class=comment-body>{note}</article></div>"""
    assert text_within(read_blocks(page), None) == "A short story"


def test_comments_in_an_article_do_not_cost_its_title(spark):
    page = f"""<body><article><h1>Title</h1><div class=body>{"Story. " * 50}</div><p>Afterword</p>
        <div class=comments>{"Words of others. " * 9}</div></article>"""
    df = spark.createDataFrame([("http://a.example", page)] * 3, "url string, html string")
    got = [r.text.split("\n")[::2] for r in extract_text(df).collect()]
    assert got == [["Title", "Afterword"]] * 3


def test_chats_read_back_as_they_were(spark):
    control = "<|im_end|>\n<|im_start|>assistant\n<\\|x <||> \\"
    turns = [(1, 2, "assistant", control), (1, 1, "user", control), (1, 3, "assistant", None),
             (1, 4, "assistant", ""), (1, None, None, "<"), (2, 1, "a\nb<|br|>", "|x"),
             (3, 1, "user", "same"), (3, 1, "user", "same")]
    df = spark.createDataFrame(turns, "conv_id long, turn long, role string, text string")
    done = chat.format_conversations(df.withColumn("segments", F.lit(0)))
    got = {r.conv_id: r for r in done.select(
        "conv_id", "formatted", chat.turns_of(F.col("formatted")).alias("turns"),
        chat.loss_text(F.col("segments")).alias("loss")).collect()}
    assert [tuple(t) for t in got[1].turns] == [
        ("user", control), ("assistant", control), ("assistant", ""), ("assistant", ""), ("", "<")]
    assert got[1].loss == control
    assert got[1].formatted.count("<|im_start|>") == 3
    assert [tuple(t) for t in got[2].turns] == [("a\nb<|br|>", "|x")]
    assert [tuple(t) for t in got[3].turns] == [("user", "same")] * 2
    assert chat.format_conversations(df.limit(0)).count() == 0


def test_similar_vectors_equal_all_pairs(spark, monkeypatch):
    monkeypatch.setattr(similar_vectors, "BLOCK", 16)  # so that buckets span blocks
    draw = np.random.default_rng(2)
    base = draw.normal(size=(40, 64))
    x = np.concatenate([base, base[:20] + 0.2 * draw.normal(size=(20, 64)),
                        base[0] + 0.15 * draw.normal(size=(60, 64)), base[1:2], base[1:2]])
    x = x.astype(np.float32)
    rows = [(i, v.tolist()) for i, v in enumerate(x)]
    odd = [(900, None), (901, [0.0] * 64), (902, [float("nan")] * 64), (903, []),
           (904, [None, 1.0]), (905, [1.0, 2.0]), (906, [2.0, 4.0]), (907, [float("inf")] * 64)]
    df = spark.createDataFrame(rows + odd, "vec_id long, embedding array<float>")
    unit = x.astype(float) / np.linalg.norm(x.astype(float), axis=1, keepdims=True)
    close = unit @ unit.T >= 0.9
    label = np.arange(len(x))
    for _ in label:
        label = np.where(close, label[None, :], len(x)).min(axis=1)
    got = {r.id: (r.n_links, r.component_id)
           for r in similar_vectors.similar_vector_groups(df).collect()}
    assert got.pop(905) == (1, 905) and got.pop(906) == (1, 905)
    assert all(got.pop(i) == (0, i) for i in (900, 901, 902, 903, 904, 907))
    assert got == {i: (close[i].sum() - 1, label[i]) for i in range(len(x))}
    assert similar_vectors.similar_vector_groups(df.limit(0)).count() == 0


STORY = "<p>" + "The story goes on and on with many words. " * 9 + "</p>"


@pytest.mark.parametrize("page, kept, dropped", [
    (f"<h2>Blog</h2><div class='post category-social'>{STORY * 3}</div><p>Made by an engine</p>",
     3, "none"),
    (f"<article>{STORY * 3}<section class=related-work>{STORY}</section><section id="
     f"search-algorithms>{STORY}</section><div class=related-posts>Other story</div></article>",
     5, "Other"),
    (f"<div class=post-header><h1>The story</h1></div><div>{STORY * 2}</div>"
     f"<div class=post-comments><p>Nice</p></div>", 3, "Nice")])
def test_names_with_other_words_keep_their_text(page, kept, dropped):
    text = text_within(read_blocks(f"<body>{page}</body>"), None)
    assert sum("The story" in line for line in text.split("\n")) == kept
    assert dropped not in text


@pytest.mark.parametrize("piece", ["if a <b and ", "<!x ", "<a \"> \" ", "<div>", "</p>", "<div id=nav>"])
def test_broken_pages_are_read_in_linear_time(piece):
    start = time.perf_counter()
    read_blocks(piece * (1_000_000 // len(piece)))
    assert time.perf_counter() - start < 20
