import numpy as np
import pytest
from tabsmith.operators.neighbours import knn


def _table(spark, ids, x, names):
    rows = [(int(i), *(None if np.isnan(v) else float(v) for v in row)) for i, row in zip(ids, x)]
    return spark.createDataFrame(rows, "id long, " + ", ".join(f"{n} double" for n in names))


def _brute(ids, x, held_ids, held, k, exclude_self):
    out = {}
    for i, row in zip(ids, x):
        dist = np.sqrt(((held - row) ** 2).sum(axis=1))
        order = [j for j in np.lexsort((held_ids, dist)) if not (exclude_self and held_ids[j] == i)]
        out[int(i)] = [(int(held_ids[j]), dist[j]) for j in order[:k]]
    return out


def _check(found, want):
    got = {}
    for r in sorted(found.collect(), key=lambda r: (r["qid"], r["rank"])):
        got.setdefault(r["qid"], []).append((r["cid"], r["dist"]))
    assert got.keys() == want.keys()
    for i, pairs in want.items():
        assert [c for c, _ in got[i]] == [c for c, _ in pairs]
        assert [d for _, d in got[i]] == pytest.approx([d for _, d in pairs])


def test_few_candidates_and_missing_values(spark):
    x = np.array([[0.0], [1.0], [np.nan], [5.0]])
    t = _table(spark, range(4), x, "a")
    whole = [0, 1, 3]
    _check(knn(t, t, "id", "id", ["a"], 10, exclude_self=True), _brute(whole, x[whole], np.array(whole), x[whole], 10, True))
    assert knn(t, t.limit(0), "id", "id", ["a"], 3).count() == 0
