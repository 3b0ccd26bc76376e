import numpy as np
import pandas as pd

from tabsmith.operators.cleaning import knn_fill_values

NAMES = ["a", "b", "c"]


def table(spark, n, gaps):
    """Rows of three whole numbers, of which those at ``gaps[row % len(gaps)]`` are missing."""
    x = np.random.default_rng(3).integers(0, 40, (n, 3)).astype(object)
    for row in range(n):
        x[row, gaps[row % len(gaps)]] = None
    return spark.createDataFrame([(i, *r) for i, r in enumerate(x.tolist())], "id long, a long, b long, c long")


def test_gaps_are_filled_where_no_row_is_complete(spark):
    df = table(spark, 90, [[0], [1], [0, 2]])
    rows = df.toPandas().set_index("id").astype(float)
    want = {}
    for i, row in rows.iterrows():
        shared = (rows.notna() & row.notna()).sum(axis=1)
        far = np.sqrt(3 / shared.where(shared > 0) * ((rows - row) ** 2).sum(axis=1))
        for name in row.index[row.isna()]:
            donors = pd.DataFrame({"far": far, "v": rows[name]}).dropna().reset_index().sort_values(["far", "id"])
            if len(donors):
                want[i, name] = donors["v"].head(5).mean()
    got = {(r["id"], r["column"]): r["filled"] for r in knn_fill_values(df, "id", NAMES).collect()}
    assert got.keys() == want.keys()
    assert all(abs(got[k] - want[k]) < 1e-9 for k in want)


def test_plan_of_filling_does_not_grow_with_the_kinds_of_gaps(spark):
    kinds = ([[], [0]], [[], [0], [1], [2], [0, 1]])
    plans = [knn_fill_values(table(spark, 45_000, k), "id", NAMES)._jdf.queryExecution().optimizedPlan().toString() for k in kinds]
    assert len(plans[0].splitlines()) == len(plans[1].splitlines())
