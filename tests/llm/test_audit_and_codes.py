"""Source audit, exact search and vector codes against plain calculations on small rows."""

import hashlib
import os
import re
from collections import Counter, defaultdict

import duckdb
import numpy as np
import pytest

from churnscope.llm import exact_search, jobs, source_terms, vector_codes

VECTORS = "vec_id long, embedding array<float>, label int, score string"


@pytest.fixture()
def vectors(spark):
    """Makes a table of vectors from lists, with a column of a clashing name."""
    def make(rows, first=0, labels=None):
        return spark.createDataFrame([(i, [float(x) if x is not None else None for x in v] if v is not None else None,
                                       labels[i - first] if labels else None, "x") for i, v in enumerate(rows, first)], VECTORS)

    return make


def expected_divergence(rows, least=3, top=200):
    """The audit by loops over (text, lang, source)."""
    docs = [(t or "", l or "", s or "") for t, l, s in rows]
    terms = [[re.sub("[A-Z]", lambda m: m[0].lower(), t) for t in re.findall(source_terms.TERM, d[0])] for d in docs]
    out = []
    for lang in {d[1] for d in docs}:
        within, counts = Counter(), defaultdict(Counter)
        for d, found in zip(docs, terms):
            if d[1] == lang:
                within.update(set(found))
                counts[d[2]].update(found)
        kept = sorted(t for t, n in within.items() if n >= least)

        def share(count):
            total = sum(count[t] for t in kept) + len(kept)
            return {t: 1 + 10 ** 9 * (count[t] + 1) // total for t in kept}

        p, whole = {s: share(c) for s, c in counts.items()}, share(sum(counts.values(), Counter()))
        far = lambda a, b: (a - b) ** 2 // b
        for s in counts:
            pair = [(-sum(far(p[s][t], p[o][t]) for t in kept), o.encode(), o) for o in counts if o != s]
            term = [(-far(p[s][t], whole[t]), t.encode(), t) for t in kept if counts[s][t] and p[s][t] > whole[t]]
            for part, found, most in (("pair", pair, None), ("term", term, top)):
                out += [(lang, s, part, item, -v, i) for i, (v, _, item) in enumerate(sorted(found)[:most], 1)]
    return sorted(out)


def test_source_divergence_matches_loops(spark):
    rows = [("The cat, the CAT-flap and İstanbul's café", "en", "a"), ("the cat!the dog", "en", "a"), ("cat CAFÉ flap's", "en", "b"),
            ("a flap dog the", "en", "b"), ("flap and the and", "en", None), (None, "en", "empty"), ("12 34 -- ", "en", "empty"),
            ("Hund und Katze", "de", "a"), ("Hund", None, "a"), ("x " * 4000 + "the" * 9000, "en", "a"), ("the cat, the", "en", "b")]
    rows += [("dog cat the", "en", "a")] * 3
    docs = spark.createDataFrame([(7, t, l, s, 1, 2) for t, l, s in rows], "doc_id int, text string, lang string, source string, n int, first int")
    for least in (1, 2, 3):
        found = source_terms.source_divergence(docs.repartition(5), least_documents=least, top_terms=3)
        assert sorted(map(tuple, found.collect())) == expected_divergence(rows, least, 3)
    assert source_terms.source_divergence(docs.limit(0)).count() == 0
    with pytest.raises(ValueError):
        source_terms.source_divergence(docs, least_documents=4)


def test_term_in_different_rare_chunks_counts_each_document_once(spark):
    # "dog" stands in three chunks of two documents, and "cat" in three chunks of three.
    docs = spark.createDataFrame([("dog, dog; cat.", "en", "a"), ("dog! cat:", "en", "b"), ("cat?", "en", "b")], "text string, lang string, source string")
    rows = source_terms.source_divergence(docs).where("part = 'term'").collect()
    assert {r["item"] for r in rows} <= {"cat"}
    assert source_terms.source_divergence(docs, least_documents=2).where("item = 'dog'").count() == 1


def test_shares_stay_exact_beyond_64_bits():
    count, total = np.array([10 ** 13 + 7, 3, 10 ** 15]), np.array([3 * 10 ** 13, 7, 10 ** 15])
    assert source_terms.billionths(count, total).tolist() == [1 + 10 ** 9 * int(c) // int(t) for c, t in zip(count, total)]


def test_source_differences_match_sql(spark, sf001):
    con = duckdb.connect()
    con.execute(f"CREATE VIEW documents AS SELECT * FROM '{os.path.join(sf001, 'documents.parquet')}'")
    assert sorted(map(tuple, jobs.source_differences(spark, sf001).collect())) == sorted(con.execute(source_terms.SOURCE_DIVERGENCE_SQL).fetchall())


def test_largest_products_match_sql(spark, sf001):
    con = duckdb.connect()
    con.execute(f"CREATE VIEW embeddings AS SELECT * FROM '{os.path.join(sf001, 'embeddings.parquet')}'")
    assert sorted(map(tuple, jobs.largest_products(spark, sf001).collect())) == sorted(con.execute(exact_search.EXACT_PRODUCTS_SQL).fetchall())


def brute_products(rows, asks, k, scale):
    whole = {i: np.floor(np.array(v, np.float32).astype(float) * scale).astype(int).astype(object) for i, v in enumerate(rows)
             if v is not None and all(x is not None and np.isfinite(x) for x in v)}
    out = []
    for q in filter(asks, whole):
        best = sorted((-int((whole[q] * x).sum()), i) for i, x in whole.items() if i != q)[:k]
        out += [(q, r, i, -s) for r, (s, i) in enumerate(best, 1)]
    return sorted(out)


@pytest.mark.parametrize("spread", [0.02, 1.0])
def test_exact_products_match_brute_force(spark, vectors, spread):
    rng = np.random.default_rng(3)
    centres = rng.standard_normal((6, 5)) * [[1], [1], [2], [1], [3], [1]]
    rows = [(centres[i % 6] + spread * rng.standard_normal(5)).tolist() for i in range(300)]
    rows += [rows[6]] * 60 + [[0.0] * 5] * 3 + [None, [1.0, None, 0, 0, 0], [float("nan")] + [0.0] * 4, [float("inf")] + [1.0] * 4]
    small = exact_search.Settings(pivots=8, queries_per_pivot=50, block=40)
    found = exact_search.exact_top_products(vectors(rows), exact_search.F.col("vec_id") % 5 == 0, 4, settings=small)
    assert sorted(map(tuple, found.collect())) == brute_products(rows, lambda i: i % 5 == 0, 4, 256)


def test_groups_need_only_vectors_within_reach():
    rng = np.random.default_rng(1)
    centres = np.eye(6) * 1000
    x = np.concatenate([c + rng.integers(-20, 20, (50, 6)) for c in centres])
    pivots = exact_search.Pivots(centres, float(np.sqrt((x * x).sum(1).max())))
    at, cells = pivots.of_queries(x), pivots.of_vectors(x)
    radius = np.array([at[at.argmin(1) == i, i].max() for i in range(6)])
    near = [(i, d) for i in range(6) for d in np.sort(cells[cells.argmin(1) == i, i])[:4]]
    needed = pivots.of_vectors(x) <= pivots.reach(radius, near, 4)
    assert needed.sum() < 0.4 * needed.size
    for q, group in zip(x, at.argmin(1)):
        score = x @ q
        assert needed[score >= np.sort(score)[-4], group].all()


def test_exact_products_odd_tables(spark, vectors):
    every = exact_search.F.lit(True)
    run = lambda df, k=2: sorted(map(tuple, exact_search.exact_top_products(df, every, k, scale=1).collect()))
    assert run(vectors([])) == run(vectors([None])) == run(vectors([[1, 2]])) == []
    assert run(vectors([[1], [2]]), 5) == [(0, 1, 1, 2), (1, 1, 0, 2)]
    repeated = vectors([[1], [2], [3]])
    assert run(repeated.union(repeated).union(repeated)) == run(repeated)
    huge = 2.0 ** 31 - 128  # products beyond what doubles hold exactly
    assert run(vectors([[huge, 3], [huge, 1], [huge, 2]]), 1)[1][2:] == (0, int(huge) ** 2 + 3)


def brute_codes(rows, parts, entries, rounds, scale):
    x = [np.floor(np.array(v, np.float32).astype(float) * scale).astype(int) for v in rows]
    width = len(x[0]) // parts
    cut = [[tuple(map(int, v[p * width: (p + 1) * width])) for v in x] for p in range(parts)]
    books = [c[:entries] for c in cut]
    far = lambda a, b: sum((i - j) ** 2 for i, j in zip(a, b))
    assign = lambda p: [min((far(v, e), i) for i, e in enumerate(books[p])) for v in cut[p]]
    for _ in range(rounds):
        for p in range(parts):
            groups = defaultdict(list)
            for v, (_, i) in zip(cut[p], assign(p)):
                groups[i].append(v)
            books[p] = [tuple(sum(c) // len(groups[i]) for c in zip(*groups[i])) if i in groups else e for i, e in enumerate(books[p])]
    final = [assign(p) for p in range(parts)]
    digest = hashlib.sha256(",".join(str(c) for b in books for e in b for c in e).encode()).hexdigest()
    return [("".join(f"{f[i][1]:02x}" for f in final), sum(f[i][0] for f in final)) for i in range(len(x))], digest


@pytest.mark.parametrize("n", [3, 200])
def test_codes_match_brute_force(spark, vectors, n):
    rng = np.random.default_rng(n)
    rows = rng.standard_normal((n, 6)).round(1).tolist()
    rows[1] = rows[0]  # equal entries: the lower index wins
    labels = [None if i % 5 == 0 else i % 3 for i in range(n)]
    want, digest = brute_codes(rows, 3, 7, 4, 50)
    by_label = Counter()
    for label, (_, error) in zip(labels, want):
        by_label[label] += error
    found = vector_codes.code_report(vectors(rows, labels=labels).repartition(3), parts=3, entries=7, rounds=4, scale=50)
    assert sorted(map(tuple, found.collect())) == [(i, c, e, by_label[labels[i]], digest) for i, (c, e) in enumerate(want)]


def test_masks_hold_every_nearest_entry():
    rng = np.random.default_rng(0)
    entries, x = rng.integers(-50, 50, (64, 4)), rng.integers(-80, 80, (500, 4))
    book = vector_codes.Codebook(entries)
    distances = ((x[:, None] - entries) ** 2).sum(2)
    masks = book.candidates(x)
    nearest = distances == distances.min(1, keepdims=True)
    held = (masks[:, None] >> np.arange(64, dtype=np.uint64) & np.uint64(1)).astype(bool)
    assert held[nearest].all() and held.mean() < 0.7
    assert (book.nearest(x)[0] == distances.argmin(1)).all()


def test_codes_of_odd_tables(spark, vectors):
    assert vector_codes.code_report(vectors([])).count() == vector_codes.code_report(vectors([None, [None] * 8])).count() == 0
    rows = vector_codes.code_report(vectors([[1.0] * 8, None, [float("nan")] * 8]).union(vectors([[1.0] * 8]))).collect()
    assert [(r["vec_id"], r["code"], r["error"]) for r in rows] == [(0, "00" * 8, 0)] * 2
    with pytest.raises(ValueError):
        vector_codes.code_report(vectors([[1.0] * 9]))


def test_source_audit_removes_its_working_tables(spark):
    import os
    from churnscope.llm.source_terms import source_divergence
    from churnscope.session import ensure_checkpoint_dir
    folder = ensure_checkpoint_dir(spark).removeprefix("file:")
    before = set(os.listdir(folder))
    docs = spark.createDataFrame([(i, "en", "ab"[i % 2], "some plain words") for i in range(6)], "doc_id long, lang string, source string, text string")
    assert source_divergence(docs).count() > 0
    assert not [n for n in set(os.listdir(folder)) - before if n.startswith(("chunk", "source-terms"))]
