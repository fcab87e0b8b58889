"""The n-gram join against a comparison of all pairs, on texts made up for these tests."""

import numpy as np
import pytest

from cityzones.llm import ngram_join


def shingles(text):
    words = (text or "").lower().split()
    return {tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def brute_force(rows, percent):
    sets = [(i, shingles(t)) for i, t in rows]
    component = list(range(len(sets)))
    for a, (i, own) in enumerate(sets):
        for b, (j, other) in enumerate(sets[:a]):
            if own and None not in (i, j) and 100 * len(own & other) >= percent * len(own | other):
                component = [component[b] if c == component[a] else c for c in component]
    least = {c: min((i for (i, _), x in zip(sets, component) if x == c and i is not None), default=None) for c in component}
    return sorted((i, len(s), least[c] if i is not None else None) for (i, s), c in zip(sets, component)
                  if i is not None)


def variants(draw, words, n, most):
    """Copies of a text in which some words are replaced."""
    out = []
    for _ in range(n):
        own = list(words)
        for at in draw.integers(0, len(own), draw.integers(0, most + 1)):
            own[at] = f"x{draw.integers(1000)}"
        out.append(" ".join(own))
    return out


@pytest.fixture(scope="module")
def rows():
    draw = np.random.default_rng(11)
    vocabulary = [f"w{i}" for i in range(400)]
    passage = draw.choice(vocabulary, 60).tolist()
    texts = ["", None, " \n", "one", "One", "one two three", "a b c d e", "a b c d e f", "A b c d e", "a b c d e f g h i j k"]
    for size, most in ((12, 1), (40, 3), (150, 8), (400, 25), (3000, 100)):
        words = draw.choice(vocabulary, size).tolist()
        texts += variants(draw, words, 12, most)
        texts += [" ".join(passage + draw.choice(vocabulary, size).tolist()) for _ in range(6)]
    texts += texts[5:20]
    return [(int(i), texts[i]) for i in draw.permutation(len(texts))]


@pytest.mark.parametrize("percent, block", [(80, 2_000_000), (80, 3000), (60, 2_000_000)])
def test_equals_all_pairs(spark, rows, percent, block):
    docs = spark.createDataFrame([(*r, "x", 1) for r in rows], "doc_id long, text string, set string, n int")
    found = ngram_join.ngram_components(docs, percent, block)
    assert sorted(map(tuple, found.collect())) == brute_force(rows, percent)


def test_odd_ids_and_empty_tables(spark):
    long = " ".join(f"w{i}" for i in range(50))
    rows = [(None, long), (4, long), (4, long), (3, long + " x"), (3, "other words"), (9, None)]
    found = ngram_join.ngram_components(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted(((r[0], r[2]) for r in found if r[0]), key=str) == [(3, 3), (3, 3), (4, 3), (4, 3), (9, 9)]
    assert [r[2] for r in found if r[0] is None] == [None]
    assert ngram_join.ngram_components(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_prefix_tree_finds_what_a_scan_finds():
    draw = np.random.default_rng(5)
    base = draw.choice(600, 200, replace=False)
    sets = {tuple(sorted(set(base[draw.random(200) < keep]) | set(draw.integers(0, 600, more))))
            for keep, more in ((1, 0), (0.9, 5), (0.95, 10), (0.5, 50), (0.1, 3)) for _ in range(20)}
    sets = [np.array(s) for s in sets]
    tree = ngram_join.PrefixTree(sets)
    for own in sets:
        expected = [i for i, s in enumerate(sets) if 100 * len(np.intersect1d(own, s)) >= 80 * len(np.union1d(own, s))]
        assert sorted(tree.similar(own, 80)) == expected


def test_near_copies_cost_few_comparisons(monkeypatch):
    draw = np.random.default_rng(6)
    sets = [np.sort(np.concatenate([np.delete(np.arange(300), draw.integers(0, 300, 10)), [300 + i]])) for i in range(500)]
    walks = []
    walk = ngram_join.PrefixTree.similar
    monkeypatch.setattr(ngram_join.PrefixTree, "similar", lambda *a: walks.append(1) or walk(*a))
    assert len(ngram_join.link_sets(sets, np.arange(500), 80)) == 499
    assert len(walks) < 5
