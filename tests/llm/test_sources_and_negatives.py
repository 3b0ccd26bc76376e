"""Source divergence and hard negatives against brute force, on rows made up for the tests."""

import re
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from tabsmith.llm import divergence, hard_negatives, residues


def plain_divergence(rows, least, most):
    df, counts, sources = defaultdict(Counter), defaultdict(Counter), defaultdict(set)
    for text, lang, source in rows:
        text, lang, source = text or "", lang or "", source or ""
        words = re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text))
        df[lang].update(set(words))
        counts[lang, source].update(words)
        sources[lang].add(source)
    out = []
    for lang, own in sources.items():
        terms = [t for t, n in df[lang].items() if n >= least]

        def shares(found, terms=terms):
            total = sum(found[t] for t in terms) + 5 * len(terms)
            return {t: 1 + 10**9 * (found[t] + 5) // total for t in terms}

        p, q = {s: shares(counts[lang, s]) for s in own}, shares(sum((counts[lang, s] for s in own), Counter()))
        for s in own:
            apart = sorted((-sum(abs(p[s][t] - p[o][t]) for t in terms), o.encode(), o) for o in own if o != s)
            marks = sorted((q[t] - p[s][t], t.encode(), t) for t in terms if counts[lang, s][t] and p[s][t] > q[t])[:most]
            for part, found in (("pair", apart), ("term", marks)):
                out += [(lang, s, part, name, -value, i + 1) for i, (value, _, name) in enumerate(found)]
    return sorted(out)


@pytest.fixture
def worded_docs():
    rng = np.random.default_rng(1)
    words = [*"abcdefgh", "Été", "ÉTÉ", "日本", "x1y", "AB", "ab", "-", "don't"]
    rows = [(" ".join(rng.choice(words, rng.integers(0, 30))), f"l{i % 3}", f"s{i % 7 if i % 2 else 0}") for i in range(300)]
    # Odd rows: nulls, no letters, repeated ones, and a language with nothing but rare words.
    return [*rows, (None, None, None), ("a b", None, "s1"), ("1 2 3", "l0", "silent"), (None, "l1", None), ("only here", "rare", "s1"), ("nor here", "rare", "s2"), *rows[:5], ("long " * 40_000, "l2", "s3")]


def test_divergence_equals_a_plain_count(spark, worded_docs, monkeypatch):
    docs = spark.createDataFrame([(*r, 1, "x") for r in worded_docs], "text string, lang string, source string, n long, term string").repartition(5)
    want = plain_divergence(worded_docs, 20, 4)
    assert sorted(map(tuple, divergence.source_divergence(docs, least_documents=20, most_terms=4).collect())) == want
    # Small slices and blocks, as large inputs have many of both.
    monkeypatch.setattr(divergence, "SLICE_SHARES", 7)
    monkeypatch.setattr(divergence, "BLOCK_SOURCES", 2)
    assert sorted(map(tuple, divergence.source_divergence(docs, least_documents=20, most_terms=4).collect())) == want


def test_no_documents_diverge_in_nothing(spark):
    docs = spark.createDataFrame([], "text string, lang string, source string")
    assert divergence.source_divergence(docs).collect() == []


def test_scores_from_residues_are_exact():
    rng = np.random.default_rng(2)
    for size, reach in ((1, 10), (64, 256), (65, 100_000), (300, 2**24), (64, 8 * 10**7)):
        a, b = (rng.integers(-reach, reach + 1, (n, size)) for n in (7, 11))
        a[0], b[0], b[1] = reach, reach, -reach
        primes = residues.primes_for(size * reach**2)
        got = residues.inner_products(residues.residues(a, primes), residues.residues(b, primes), primes)
        assert got.tolist() == (a.astype(object) @ b.astype(object).T).tolist()


def test_plain_scores_are_exact_up_to_their_limit():
    rng = np.random.default_rng(4)
    a = rng.integers(-500, 501, (9, 60))
    assert residues.primes_within(int((a**2).sum(axis=1).max())) == ()
    assert residues.inner_products(residues.residues(a, ()), residues.residues(a, ()), ()).tolist() == (a @ a.T).tolist()
    assert residues.primes_within(2**24)


def plain_negatives(rows, asked):
    rows = [(i, label, np.floor(256 * v).astype(np.int64)) for i, label, v in rows]
    out = []
    for i, label, v in rows:
        if i not in asked:
            continue
        near = sorted((-int(w @ v), j, other) for j, other, w in rows if j != i)
        for p, j, _ in [x for x in near if x[2] == label][:5]:
            inside = [x for x in near if x[2] != label and -80 * p <= -100 * x[0] <= -100 * p][:5]
            out += [(i, j, r + 1, k, -p, -s) for r, (s, k, _) in enumerate(inside)]
    return sorted(out)


@pytest.mark.parametrize("block", [4096, 40])
def test_hard_negatives_equal_all_pairs(spark, monkeypatch, block):
    monkeypatch.setattr(hard_negatives, "BLOCK_ROWS", block)
    monkeypatch.setattr(hard_negatives, "BLOCK_ANCHORS", 3)
    rng = np.random.default_rng(3)
    made = rng.standard_normal((400, 8))
    made[100:250] = made[100]
    rows = [(i, int(i % 3), v) for i, v in enumerate(made)]
    odd = [(1000, None, [1.0] * 8), (1001, 1, None), (1002, 1, [float("nan")] * 8), (1003, 1, [None] * 8), (1004, 1, []), (1005, 1, [float("inf")] * 8), (1006, 1, [1.0] * 3), (None, 1, [1.0] * 8)]
    table = [(i, label, v.tolist(), 0) for i, label, v in rows] + [(*r, 0) for r in odd]
    # The repeated rows have a larger label or none, so they change nothing.
    table += [(5, 9, [9.0] * 8, 0), (7, 1, made[7].tolist(), 0)]
    df = spark.createDataFrame(table, "vec_id long, label int, embedding array<double>, score int")
    got = hard_negatives.mine_hard_negatives(df, (F.col("vec_id") % 20 == 0) | (F.col("vec_id") == 1006))
    assert sorted(map(tuple, got.collect())) == plain_negatives(rows, set(range(0, 400, 20)))
    assert hard_negatives.mine_hard_negatives(df.limit(0), F.col("vec_id") % 20 == 0).collect() == []


def test_blocks_of_vectors_are_never_sent_to_every_executor(spark, monkeypatch):
    plans = []
    cut = hard_negatives.cut_lineage

    def watched(df):
        out = cut(df)
        plans.append(df._jdf.queryExecution().optimizedPlan().toString())
        return out

    monkeypatch.setattr(hard_negatives, "cut_lineage", watched)
    rows = spark.range(300).selectExpr("id AS vec_id", "id % 3 AS label", "array(sin(id), cos(id)) AS embedding")
    hard_negatives.mine_hard_negatives(rows, F.col("vec_id") % 20 == 0).collect()
    joins = [line for plan in plans for line in plan.split("\n") if "Join" in line]
    assert len(joins) == 3
    assert all("strategy=merge" in line for line in joins)
