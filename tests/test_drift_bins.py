"""Tests for the binning used by the population stability index (PSI)."""

from riskloom.operators import drift
from riskloom.operators.columns import create_local_df
from tests.helpers import get_executed_plan, collect_rows


def test_binning_uses_codegen_expressions(spark):
    records = [
        (1.0, 5, "a"),
        (1.0000001, None, "a"),
        (2.5, None, None),
        (None, None, "b"),
        (99.0, None, "a"),
    ]
    df = create_local_df(
        spark, records, "x double, unseen long, kind string"
    ).repartition(2)
    counts = drift._count_by_bin(
        df, {"x": [1.0, 1.0, 2.0, 3.0, 4.0, 5.0, 6.0, 7.0, 3e6], "unseen": []}, ["kind"]
    )
    assert "lambdafunction" not in get_executed_plan(counts)
    assert sorted(collect_rows(counts)) == [
        *[("kind", "=a", 3), ("kind", "=b", 1), ("kind", "missing", 1)],
        *[("unseen", "=0", 1), ("unseen", "missing", 4)],
        *[("x", "=8", 3), ("x", "=9", 1), ("x", "missing", 1)],
    ]
