"""Word-based operators against brute force, on made-up texts with copies, near copies and odd rows."""

import hashlib
import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from churnscope.llm import ngram_join, quality, substring_dedup
from churnscope.llm.stage import stored
from churnscope.llm.words import words


def texts(seed=5):
    pick = random.Random(seed)
    vocabulary = [f"w{i}é" for i in range(400)]
    passage = " ".join(pick.choices(vocabulary, k=70))
    base = [pick.choices(vocabulary, k=pick.randint(20, 160)) for _ in range(25)]
    rows = [" ".join(b) for b in base]
    for b in base[:12]:
        for edits in (0, 1, 2, 5):
            near = list(b)
            for _ in range(edits):
                near[pick.randrange(len(near))] = "new"
            rows.append("\n".join([" ".join(near[:9]), " ".join(near[9:])]))
    rows += [f"{r} {passage}\n{r[:40]}" for r in rows[:8]] + ["x " * 300, "x " * 200, "a b", "A b", "a", "", " \t\n", None, None, "a\xa0b"]
    pick.shuffle(rows)
    return rows


def tokens(text):
    return (text or "").encode().split()


@pytest.mark.parametrize("size,percent", [(3, 90), (5, 80)])
def test_groups_equal_brute_force(documents, size, percent):
    rows = texts()
    sets = []
    for t in rows:
        w = [x.lower() for x in tokens(t)]
        sets.append({tuple(w[i: i + size]) for i in range(len(w) - size + 1)} if len(w) >= size else {tuple(w)} - {()})
    group = list(range(len(rows)))
    for _ in rows:
        for i, a in enumerate(sets):
            for j, b in enumerate(sets[:i]):
                if a and b and 100 * len(a & b) >= percent * len(a | b):
                    group[i] = group[j] = min(group[i], group[j])
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in ngram_join.similar_groups(documents(rows), size, percent).collect()}
    assert got == {i: (len(s), group[i]) for i, s in enumerate(sets)}


@pytest.mark.parametrize("percent", [60, 80, 90])
def test_similar_sets_share_a_signature(percent):
    """Whatever members count as frequent, and in whatever order."""
    rng = np.random.default_rng(percent)
    for _ in range(1500):
        pool = np.unique(rng.integers(0, 1 << 63, 400).astype(np.uint64))
        frequent = np.sort(rng.choice(pool, int(rng.integers(0, len(pool)) * rng.integers(0, 2)), replace=False))
        rank = rng.permutation(len(frequent))
        a = rng.choice(pool, int(rng.integers(2, 300)), replace=False)
        left = a[: len(a) - int(rng.integers(0, max(1, len(a) * (100 - percent) // 100 + 1)))]
        b = np.unique(np.concatenate([left, rng.choice(pool, int(rng.integers(0, 1 + len(a) // 20)))]))
        a, both = np.sort(a), len(np.intersect1d(a, b))
        if len(a) == both == len(b) or 100 * both < percent * (len(a) + len(b) - both):
            continue
        small, large = sorted((a, b), key=len)
        short, long = ngram_join.signatures(small, frequent, rank, percent)[0], sum(ngram_join.signatures(large, frequent, rank, percent), [])
        assert set(short) & set(long)


def test_wide_sketches_never_overstate_the_difference():
    rng = np.random.default_rng(2)
    for _ in range(300):
        pool = rng.integers(0, 1 << 63, 500).astype(np.uint64)
        a, b = (np.unique(rng.choice(pool, rng.integers(1, 500))) for _ in "ab")
        real = len(np.setxor1d(a, b))
        found = ngram_join.least_difference(ngram_join.wide_sketch(a), ngram_join.wide_sketch(b))
        assert found <= real
        if 0.8 < len(a) / len(b) < 1.25:  # sets that may be similar
            assert found >= 0.5 * real


def test_documents_of_one_template_are_not_compared():
    """Their members of their own fill the short prefix, so pairs don't grow with the square of their number."""
    rng = np.random.default_rng(0)
    template = np.unique(rng.integers(0, 1 << 63, 170).astype(np.uint64))
    rank, seen = np.arange(len(template)), set()
    for _ in range(50):
        own = rng.integers(0, 1 << 63, 30).astype(np.uint64)  # 170 of 230 are the same: 0.74
        short, _ = ngram_join.signatures(np.sort(np.concatenate([template, own])), template, rank, 80)
        assert short and not seen & set(short)
        seen |= set(short)


def test_few_documents_share_a_rare_member_also_in_large_tables():
    """Documents with a rare member in common are compared in pairs."""
    assert ngram_join.least_frequent(0) == ngram_join.least_frequent(100_000_000) == ngram_join.LEAST_SEEN
    assert ngram_join.least_frequent(1_000_000_000) < 500


def test_frequent_members_are_counted_in_all_documents(documents):
    """Made-up texts: phrase i stands in 40 + i documents, and only from 48 on is it frequent."""
    rows = [" ".join(f"a{i} b{i} c{i} end{i}x{k}" for i in range(20) if k < 40 + i) for k in range(60)] + [None, "", "a0 b0"]
    frequent, rank = ngram_join.frequent_members(documents(rows).repartition(5), 3, stored)
    phrases = [next(ngram_join.shingle_sets(pa.array([f"a{i} b{i} c{i}"]), 3))[0] for i in range(8, 20)]
    assert sorted(phrases) == frequent.tolist()
    assert [m for _, m in sorted(zip(rank.tolist(), frequent.tolist()))] == phrases


def test_templated_documents_equal_brute_force(documents):
    pick = random.Random(3)
    template = " ".join(f"t{i}" for i in range(120))
    rows = [f"{template} " + " ".join(pick.choices("abcdefgh", k=pick.choice([5, 12, 30, 60]))) for _ in range(120)]
    sets = [{tuple(w[i: i + 3]) for i in range(len(w) - 2)} for w in map(str.split, rows)]
    group = list(range(len(rows)))
    for _ in range(10):
        for i, a in enumerate(sets):
            for j, b in enumerate(sets):
                if 100 * len(a & b) >= 90 * len(a | b):
                    group[i] = group[j] = min(group[i], group[j])
    # Rows that share an id and a text change nothing.
    found = ngram_join.similar_groups(documents(rows).union(documents(rows).limit(9)), 3, 90).collect()
    assert len(found) == 129 and {r.doc_id: r.component_id for r in found} == dict(enumerate(group))


def test_repeated_windows_equal_brute_force(documents):
    rows, size = texts(), 50
    seen = {}
    for i, t in enumerate(rows):
        w = tokens(t)
        for s in range(len(w) - size + 1):
            seen.setdefault(tuple(w[s: s + size]), i)
    expected = {}
    for i, t in enumerate(rows):
        w = tokens(t)
        gone = {k for s in range(len(w) - size + 1) if seen[tuple(w[s: s + size])] < i for k in range(s, s + size)}
        left = b" ".join(x for k, x in enumerate(w) if k not in gone)
        expected[i] = (len(w), len(gone), hashlib.sha256(left).hexdigest())
    cut = substring_dedup.remove_repeated(documents(rows), size)
    got = {r.doc_id: (r.n_words, r.n_removed, r.kept_sha256) for r in substring_dedup.word_digests(cut).collect()}
    assert got == expected
    assert sum(r[1] for r in expected.values()) > 500


def test_repeat_lengths_equal_brute_force():
    pick = random.Random(1)
    rows = [" ".join(pick.choice("ab") for _ in range(pick.randint(0, 25))) for _ in range(80)] + ["", None, "é é é"]
    found = words(pa.array(rows))
    got = quality.repeat_lengths(found)
    for i, t in enumerate(rows):
        w = tokens(t)

        def common(a, b):
            n = 0
            while max(a, b) + n < len(w) and w[a + n] == w[b + n]:
                n += 1
            return n

        expected = [max([common(a, b) for b in range(len(w)) if a != b], default=0) for a in range(len(w))]
        assert list(got[found.first[i]: found.first[i + 1]]) == expected


def test_quality_measures(documents):
    plain = " ".join(f"word{i}" for i in range(60))
    rows = [plain, "one line\none line\n \n" + plain, plain + " # $$", "a b c " * 40, "short text", "", None,
            " ".join(["#$%&"] * 5 + [f"word{i}" for i in range(60)])]
    got = {r.doc_id: r for r in quality.quality_verdicts(documents(rows)).collect()}
    for i, t in enumerate(rows):
        w = [x.decode() for x in tokens(t)]
        windows = Counter(tuple(w[k: k + 3]) for k in range(len(w) - 2))
        repeat = {k + j for k in range(len(w) - 2) if windows[tuple(w[k: k + 3])] > 1 for j in range(3)}
        assert (got[i].n_words, got[i].word_chars, got[i].n_repeat_words) == (len(w), sum(map(len, w)), len(repeat))
    assert got[1].n_dup_lines == 1 and got[2].n_symbols == 3
    assert [got[i].kept for i in range(len(rows))] == [True, True, True, False, False, False, False, False]
    assert {r.doc_id for r in quality.good_documents(documents(rows)).collect()} == {0, 1, 2}


def test_empty_tables(documents):
    none = documents([])
    assert ngram_join.similar_groups(none).count() == 0
    assert substring_dedup.remove_repeated(none).count() == 0
    assert quality.quality_verdicts(none).count() == 0


def test_join_leaves_no_working_tables(documents, spark):
    import glob

    folders = lambda: set(glob.glob(f"{spark.conf.get('spark.checkpoint.dir').removeprefix('file:')}/ngram-join-*"))
    before = folders()
    groups = ngram_join.similar_groups(documents(["a b c d e f g"] * 2))
    assert folders() == before and [r.component_id for r in groups.collect()] == [0, 0]
