"""Trained operators: held-out accuracy and recall on made-up and test tables."""

import os
import time
import zlib
from html.parser import HTMLParser

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from churnscope.llm import html_text, neighbours, toxicity

STORY = "A fairly long paragraph of the story, which says several things and then ends. It has two sentences."


@pytest.mark.parametrize("page,text", [
    (None, ""), ("", ""), ("<nav><a href=/>Home</a></nav>", ""),
    (f"<div class='cookie-notice'>{STORY}</div><div class=post><h1>A &amp; B</h1><p>{STORY}\n  <b>x</b><p>Short.</div>"
     f"<div id=comments><p>{STORY}</p></div><footer>{STORY}</footer>", f"A & B\n{STORY} x\nShort."),
    (f"<main><script>var a='<p>';</script><p>{STORY}</p><form>{STORY}</form></main><aside>{STORY}</aside>", STORY),
    (f"<html><head><meta charset=utf-8><title>No</title><style>p {{}}</style><body><article><p>{STORY}</article>", STORY),
    (f"<head><title>No</title><link href=x>\n<article><p>{STORY}</article>", STORY),
    (f"<head><title>No</title></head><article><p>{STORY}</article>", STORY),
    # Quotes inside a value or a name, and one that is never closed.
    (f"<article><p title=O'Neil>{STORY}</p><p>It's here.</p><p>{STORY}</p></article>", f"{STORY}\nIt's here.\n{STORY}"),
    (f"<article><p class=\"a\" \">{STORY}</p><p>{STORY}</p></article>", f"{STORY}\n{STORY}"),
    (f"<article><p>{STORY}</p><p title=\"a>{STORY}</p></article>", f"{STORY}\n{STORY}"),
    (f"<article><!--> <p title='a > b' data-x = \"<p>\">{STORY}</p></article>", STORY),
    # Short articles with a header of their own.
    (f"<nav><a href=/>Home</a></nav><article><header><h1>Title</h1></header><p>{STORY}</p><p>{STORY}</p></article>", f"{STORY}\n{STORY}"),
    ("<article><header><h1>Title</h1></header><p>First words.</p><p>Two more.</p></article>", "First words.\nTwo more."),
])
def test_main_text(page, text):
    assert html_text.default_model().text(page) == text


def test_work_does_not_grow_with_the_square_of_the_depth():
    n, model = 50_000, html_text.default_model()
    began = time.process_time()
    assert model.text("<article>" + "<div>" * n + STORY + "</div>" * n + f"<p>{STORY}</article>") == f"{STORY}\n{STORY}"
    assert model.text(f"<article><p>{STORY}<b>" + "<i>" * n + "</u>" * n + "x") == f"{STORY}x"
    assert time.process_time() - began < 40  # minutes, if each tag walked its whole path


def test_main_text_of_held_out_pages():
    right = wrong = 0
    for page in html_text.labelled_pages(60, seed=99):
        nodes = html_text.tree(page)
        for node, odds in zip(nodes, html_text.default_model().marginals(nodes)):
            if node.text:
                agrees = (odds > 0) == (node.truth is not False)
                right, wrong = right + agrees * len(node.text[0]), wrong + (not agrees) * len(node.text[0])
    assert right > 0.95 * (right + wrong)


class ArticleBlocks(HTMLParser):
    """The blocks of text inside <article>, by the standard library's parser."""

    def __init__(self, page):
        super().__init__()
        self.inside, self.blocks = False, [""]
        self.feed(page)
        self.close()

    def handle_starttag(self, tag, attrs):
        self.inside |= tag == "article"
        if tag == "br":
            self.blocks[-1] += " "
        elif tag not in html_text.INLINE:
            self.blocks.append("")

    def handle_endtag(self, tag):
        self.inside &= tag != "article"
        if tag not in html_text.INLINE:
            self.blocks.append("")

    def handle_data(self, data):
        self.blocks[-1] += data if self.inside else ""


def test_texts_of_a_table_of_pages(spark, data_root):
    pages = spark.read.parquet(os.path.join(data_root, "sf0.001", "pages.parquet"))
    odd = [(-1, "u", None), (-2, None, ""), (-3, "u", "no markup at all"), (-3, "u", "no markup at all")]
    rows = pages.select("page_id", "url", "html").unionAll(spark.createDataFrame(odd, "page_id long, url string, html string"))
    got = html_text.extract_text(rows.withColumn("text", F.lit("clash")).withColumn("n_chars", F.lit(None)))
    assert got.columns == ["page_id", "url", "text", "n_chars"]
    got = got.toPandas()
    assert (got["n_chars"] == got["text"].str.len()).all() and (got["page_id"] == -3).sum() == 2
    expected = {r.page_id: "\n".join(filter(None, (" ".join(b.split()) for b in ArticleBlocks(r.html or "").blocks)))
                for r in pages.collect()}
    known = got[got["page_id"] >= 0]
    assert dict(zip(known["page_id"], known["text"])) == expected
    assert html_text.extract_text(pages.limit(0)).count() == 0


def test_scores_of_a_table_of_documents(spark, documents):
    pick = np.random.default_rng(1)
    plain = [" ".join("".join(pick.choice(list("aeilnorst"), 6)) for _ in range(40)) for _ in range(600)]
    # Made-up insults in every third text.
    texts = [t + " zugfump quablork vexdrib" if i % 3 == 0 else t for i, t in enumerate(plain)]
    labels = spark.createDataFrame([(i, int(i % 3 == 0)) for i in range(600)] + [(1, None), (None, 1)], "doc_id long, toxic int")
    held = {i for i in range(600) if zlib.crc32(str(i).encode()) % 5 == 0}
    docs = documents(texts + ["", None, (None, texts[0]), (3, texts[3])]).withColumn("score", F.lit("clash"))
    model = toxicity.fit_labelled(docs, labels)
    got = toxicity.score_documents(docs, model).toPandas()
    assert len(got) == 604 and set(got["doc_id"][got["held_out"]]) == held | {i for i in (600, 601) if zlib.crc32(str(i).encode()) % 5 == 0}
    tested = got[got["held_out"] & (got["doc_id"] < 600)]
    assert (tested["predicted"] == (tested["doc_id"] % 3 == 0)).mean() > 0.95
    assert (got["predicted"] == (got["score"] >= 0.5)).all() and got["score"].between(0, 1).all()
    # Labels of held-out documents are never learnt from.
    turned = labels.withColumn("toxic", F.when(toxicity.held_out(F.col("doc_id")), 1 - F.col("toxic")).otherwise(F.col("toxic")))
    again = toxicity.fit_labelled(docs, turned)
    assert (again.toxic, again.ordinary) == (model.toxic, model.ordinary) and (again.weights == model.weights).all()
    assert toxicity.score_documents(docs.limit(0), toxicity.fit_labelled(docs.limit(0), labels)).count() == 0


def test_toxic_wording_in_held_out_texts():
    pick = np.random.default_rng(0)
    word = lambda: "".join(pick.choice(list("aeilnorst"), 6))
    plain = [" ".join(word() for _ in range(40)) for _ in range(900)]
    # Made-up insults, three in each toxic text.
    toxic = [" ".join(pick.permutation(t.split() + ["zugfump", "quablork", "vexdrib"])) for t in plain[:300]]
    model = toxicity.fit(toxic[:200], plain[300:700])
    assert (model.scores(toxic[200:]) >= 0.5).mean() > 0.9
    assert (model.scores(plain[700:]) >= 0.5).mean() < 0.05
    assert ((0 <= model.scores(["", None])) & (model.scores(["", None]) < 0.5)).all()
    assert (toxicity.fit([], plain[:5]).scores(plain[:5]) < 0.5).all()


def test_recall_of_neighbours(spark, data_root):
    vectors = spark.read.parquet(os.path.join(data_root, "sf0.1", "embeddings.parquet"))
    every = vectors.select("vec_id", F.col("embedding").alias("vector")).toPandas()
    exact = neighbours.nearest(every, every[every["vec_id"] % 20 == 0], 20)
    got = neighbours.nearest_neighbours(vectors, F.col("vec_id") % 20 == 0, 20).toPandas()
    found = set(zip(got["query_id"], got["vec_id"])) & set(zip(exact["query_id"], exact["vec_id"]))
    assert len(found) >= 0.9 * len(exact)


def test_ties_go_to_the_smallest_ids():
    pick = np.random.default_rng(3)
    x = pick.integers(0, 2, (3000, 12)).astype(float)
    x[:, 0] = 1
    rows = pd.DataFrame({"vec_id": pick.permutation(3000), "vector": list(x)})
    got = neighbours.nearest(rows, rows[:50], 5)
    for own, q in zip(rows["vec_id"][:50], x):
        best = sorted((-s, i) for s, i in zip(x @ q, rows["vec_id"]) if i != own)[:5]
        assert [(-s, i) for s, i in zip(got["score"][got["query_id"] == own], got["vec_id"][got["query_id"] == own])] == best


def test_odd_vectors(spark):
    nan, inf = float("nan"), float("inf")
    rows = [(0, [1.0, 0.0]), (1, [1.0, 0.0]), (2, [0.5, 1.0]), (3, None), (4, [0.0, 0.0]), (5, [nan, 1.0]), (6, [inf, 1.0]),
            (7, [None, 1.0]), (20, [0.0, 1.0])]
    vectors = spark.createDataFrame(rows, "vec_id long, embedding array<float>")
    got = neighbours.nearest_neighbours(vectors, F.col("vec_id") % 20 == 0, 2).orderBy("query_id", "rank").collect()
    assert [tuple(r) for r in got] == [(0, 1, 1, 1.0), (0, 2, 2, 0.5), (20, 1, 2, 1.0), (20, 2, 0, 0.0)]
    assert neighbours.nearest_neighbours(vectors.limit(0), F.lit(True)).count() == 0
