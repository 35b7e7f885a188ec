"""Test that splits, folds and samples have exact sizes, are unbiased and do not depend on physical layout."""

import math

import pyarrow.parquet as pq
import pytest

from rolescout.operators import sampling
from rolescout.plans import preparation, preparation_sql
from rolescout.schema import PLAYER_GAMES
from tests.support import (
    assert_same_rows,
    make_dataframe,
    make_player_rows,
    run_sql,
    collect_sorted_tuples,
    write_tables,
)


@pytest.fixture(scope="module")
def reordered_dir(messy_dir, tmp_path_factory) -> str:
    sorted_table = pq.read_table(f"{messy_dir}/player_games.parquet").sort_by(
        "gold_earned"
    )
    return write_tables(tmp_path_factory.mktemp("reordered"), player_games=sorted_table)


def test_split_has_exact_sizes_and_no_row_order_bias(spark, messy_dir):
    split_df = preparation.stratified_split(spark, messy_dir)
    assert_same_rows(
        split_df.drop("is_test"),
        run_sql(messy_dir, preparation_sql.STRATIFIED_FOLDS).drop_columns("fold"),
    )
    for _, role_pdf in split_df.toPandas().groupby("role"):
        test_pdf = role_pdf[role_pdf["is_test"]]
        assert len(test_pdf) == math.ceil(len(role_pdf) / 5)
        assert (
            abs(test_pdf["win"].sum() - len(test_pdf) * role_pdf["win"].mean()) <= 0.5
        )
        assert (
            test_pdf["row_id"] < role_pdf["row_id"].median()
        ).mean() == pytest.approx(0.5, abs=0.1)


@pytest.mark.parametrize(
    "job", [preparation.stratified_split, preparation.sample_per_role]
)
def test_sampling_depends_on_seed_not_row_order(
    spark, messy_dir, reordered_dir, empty_dir, job
):
    baseline = collect_sorted_tuples(job(spark, messy_dir))
    assert baseline == collect_sorted_tuples(job(spark, reordered_dir))
    assert baseline != collect_sorted_tuples(job(spark, messy_dir, seed=43))
    assert job(spark, empty_dir).isEmpty()


def test_small_strata(spark):
    df = make_dataframe(
        spark,
        PLAYER_GAMES,
        make_player_rows(*[{"win": 1}] * 7, *[{"win": 0}] * 6, {"role": "Mid"}),
    )
    test_df = df.where(sampling.held_out_flag(df))
    assert collect_sorted_tuples(test_df, "role", "win") == [
        ("Mid", 1),
        ("Top", 0),
        ("Top", 1),
        ("Top", 1),
    ]
    folds = collect_sorted_tuples(
        df.select("row_id", sampling.fold_number(df).alias("fold"))
    )
    assert [fold for _, fold in folds] == [0, 0, 0, 1, 1, 2, 2, 0, 0, 1, 1, 2, 2, 0]


@pytest.mark.parametrize("folder", ["tiny_dir", "messy_dir"])
def test_samples_without_replacement_up_to_size_limit(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    population = run_sql(data_dir, preparation_sql.STRATIFIED_FOLDS).to_pandas()
    sample = preparation.sample_per_role(spark, data_dir).toPandas()
    assert sample["row_id"].is_unique
    assert (sample["is_background"] == (sample["draw"] <= 50)).all()
    for role, role_population in population.groupby("role"):
        role_sample = sample[sample["role"] == role]
        assert sorted(role_sample["draw"]) == list(
            range(1, min(len(role_population), 1000) + 1)
        )
        assert role_sample["row_id"].isin(role_population["row_id"]).all()
        assert abs(role_sample["draw"].corr(role_sample["row_id"])) < 4 / math.sqrt(
            len(role_sample)
        )
