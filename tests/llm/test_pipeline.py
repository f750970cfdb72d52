"""Stages of corpus preparation on made-up rows with missing and repeated ids."""

import random

import corpus_pipeline


def texts(n):
    pick = random.Random(8)
    return [" ".join(pick.choices([f"w{i}" for i in range(900)], k=60)) for _ in range(n)]


def rows(docs):
    return sorted(((r.doc_id, r.text) for r in docs.collect()), key=str)


def test_documents_without_an_id_stay(spark, documents):
    a, b, c = texts(3)
    docs = documents([(None, a), (None, b), (7, c), (None, c + " more"), (5, b + " more")])
    kept = corpus_pipeline.one_of_each_group(spark, docs, "")
    assert rows(kept) == sorted([(None, a), (7, c), (5, b + " more")], key=str)
    assert rows(corpus_pipeline.mixed_languages(spark, kept, "")) == rows(kept)


def test_one_row_of_each_group_stays(spark, documents):
    a, b, c = texts(3)
    docs = documents([(1, a), (1, a), (2, a), (3, b), (3, c), (3, c), (4, c + " more"), (None, b), (None, b)])
    kept = corpus_pipeline.one_of_each_group(spark, docs, "")
    assert kept.columns == docs.columns
    assert rows(kept) == sorted([(1, a), (3, b), (3, c)], key=str)
