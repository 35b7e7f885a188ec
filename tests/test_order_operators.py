"""Test quantiles, percentiles, medians and row positions against in-memory reference results."""

import math

import numpy as np
import pandas as pd
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import asc, desc

from rolescout.operators import bounded, percentiles, quantiles, ranks
from rolescout.operators.bounded import local_table
from rolescout.plans import features, features_sql, ranking, ranking_sql
from tests.support import run_sql, collect_sorted_tuples

NULLABLE_FLOATS = st.one_of(
    st.none(), st.integers(-3, 3).map(float), st.floats(-1e300, 1e300)
)


@settings(max_examples=15)
@given(
    values=st.lists(NULLABLE_FLOATS, max_size=40),
    share=st.sampled_from([0.0, 0.25, 0.5, 0.99, 1.0]),
)
def test_quantiles_match_numpy(spark, values, share):
    actual = quantiles.column_quantiles(
        local_table(spark, zip(values), "x double"), ["x"], share
    )["x"]
    non_null = [value for value in values if value is not None]
    assert actual == (
        len(non_null),
        pytest.approx(np.quantile(non_null, share), rel=1e-9) if non_null else None,
    )


def test_order_statistics_handle_dense_buckets_and_extreme_longs(spark):
    clustered = [2**62 + i**3 for i in range(3000)]
    extremes = [
        -(2**63),
        -(2**63) + 1,
        -(2**63) + 2,
        -1,
        0,
        2**63 - 3,
        2**63 - 2,
        2**63 - 1,
    ]
    rows = [(0, value) for value in clustered] + [(2, value) for value in extremes]
    actual = quantiles.order_statistics(
        local_table(spark, rows, "series int, value long"),
        3,
        lambda sizes: [[0, 5, 6, 2999, 3001], [1], range(1, 9)],
    )
    assert actual == [
        (3000, [None, clustered[4], clustered[5], clustered[2998], None]),
        (0, [None]),
        (8, extremes),
    ]


@pytest.fixture(scope="module")
def skewed() -> pd.DataFrame:
    """Skewed data: a third of the rows share one value and most share one group. Both columns contain nulls."""
    rng = np.random.default_rng(1)
    values = np.where(rng.random(9000) < 1 / 3, 0.25, rng.normal(size=9000).round(3))
    values[::97] = np.nan
    groups = rng.choice(
        np.array(["hot", "warm", "", None]), 9000, p=[0.8, 0.18, 0.001, 0.019]
    )
    return pd.DataFrame({"row_id": range(9000), "team": groups, "x": values})


def to_dataframe(spark, pdf: pd.DataFrame):
    rows = pdf.astype(object).where(pdf.notna(), None).itertuples(index=False)
    return local_table(spark, rows, "row_id long, team string, x double")


@pytest.mark.parametrize(
    "small_limit", [bounded.MAX_SMALL_ROWS, 1], ids=["broadcast", "shuffled"]
)
def test_percentiles_match_pandas(spark, skewed, monkeypatch, small_limit):
    monkeypatch.setattr(bounded, "MAX_SMALL_ROWS", small_limit)
    actual = (
        percentiles.with_percentile(to_dataframe(spark, skewed), "p", "x", "team")
        .orderBy("row_id")
        .toPandas()
    )
    np.testing.assert_allclose(
        actual["p"], skewed.groupby("team")["x"].rank(pct=True), rtol=1e-12
    )


@pytest.mark.parametrize("num_rows", [9000, 8999, 2, 3])
def test_group_medians_match_pandas(spark, skewed, num_rows):
    pdf = skewed[skewed["x"] != 0.25].head(num_rows) if num_rows < 9000 else skewed
    actual = percentiles.group_medians(to_dataframe(spark, pdf), "median", "x", "team")
    assert dict(collect_sorted_tuples(actual)) == pytest.approx(
        pdf.groupby("team")["x"].median().dropna().to_dict()
    )


def test_positions_are_consecutive_across_range_partitions(spark, configure, skewed):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    pdf = skewed.dropna()
    actual = ranks.with_position(
        to_dataframe(spark, pdf), "n", [desc("x"), asc("row_id")], ["team"]
    )
    assert actual.rdd.getNumPartitions() > 3
    expected = pdf.groupby("team")["x"].rank(method="first", ascending=False)
    assert [
        n for _, n in collect_sorted_tuples(actual, "row_id", "n")
    ] == expected.tolist()


def test_approximate_outlier_caps_are_within_rank_error_bounds(spark, messy_dir):
    pdf = run_sql(messy_dir, features_sql.ROWS_WITH_RATES).to_pandas()
    caps = features.approx_outlier_caps(spark, messy_dir).collect()
    assert len(caps) == 11
    for stat, count, cap in caps:
        values = np.sort(pdf[stat].dropna())
        assert count == len(values)
        assert (
            values[math.floor(0.989 * count) - 1]
            <= cap
            <= values[math.ceil(0.991 * count)]
        )


def test_approximate_percentiles_are_within_tolerance_and_monotonic(
    spark, messy_dir, empty_dir
):
    exact = (
        run_sql(messy_dir, ranking_sql.MODEL_PERCENTILE).sort_by("row_id").to_pandas()
    )
    actual = (
        ranking.approx_model_percentile(spark, messy_dir).orderBy("row_id").toPandas()
    )
    np.testing.assert_allclose(actual["probability"], exact["probability"], rtol=1e-12)
    np.testing.assert_allclose(
        actual["performance_percentile"],
        exact["performance_percentile"],
        atol=0.005,
        rtol=0,
    )
    for _, role_pdf in actual.dropna().groupby("role"):
        assert role_pdf.sort_values("probability")[
            "performance_percentile"
        ].is_monotonic_increasing
        assert (
            role_pdf.groupby("probability")["performance_percentile"].nunique().max()
            == 1
        )
    assert ranking.approx_model_percentile(spark, empty_dir).isEmpty()
