import random

import numpy as np
import pytest

from vitalspark.operators.quantiles import exact_quantiles

SHARES = [0, 0.1, 0.25, 0.5, 0.75, 1]


@pytest.mark.parametrize("parts", ["1", "8"])
def test_equal_to_numpy(spark, parts):
    """Ties, a value that most rows hold, missing values, a group without values."""
    pick = random.Random(5)
    rows = [(pick.choice(["a", "b", None]), pick.choice([0.0, 0.0, pick.gauss(0, 9), None, float("nan")]), pick.randint(0, 5)) for _ in range(3000)]
    rows += [("c", None, 1), ("d", 2.5, None)]
    spark.conf.set("spark.sql.shuffle.partitions", parts)
    found = exact_quantiles(spark.createDataFrame(rows, "g string, x double, n int"), ["x", "n"], SHARES, "g")
    alone = exact_quantiles(spark.createDataFrame(rows, "g string, x double, n int"), ["x", "n"], SHARES)
    spark.conf.set("spark.sql.shuffle.partitions", "8")
    for i, column in enumerate(["x", "n"], 1):
        for g in ("a", "b", "c", "d", None, "all"):
            values = [r[i] for r in rows if (g == "all" or r[0] == g) and r[i] is not None and r[i] == r[i]]
            count, got = alone[None, column] if g == "all" else found[g, column]
            assert count == len(values)
            assert got == (pytest.approx(np.quantile(values, SHARES).tolist()) if values else None)


def test_no_rows(spark):
    assert exact_quantiles(spark.createDataFrame([], "x double"), ["x"], SHARES) == {}
