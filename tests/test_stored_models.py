"""Test stored models with unusual but valid structures, and training on the minimum required data."""

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.pandas.types import to_arrow_schema
from rolescout.plans import scoring, scoring_sql, training
from rolescout.schema import FAMILIES, PLAYER_GAMES
from rolescout.sources.model_tables import table_name, table_schema
from tests.support import (
    make_arrow_table,
    assert_same_rows,
    make_player_rows,
    run_sql,
    collect_sorted_tuples,
    write_tables,
)

LEVEL_SLOT = 5
NODE_FIELDS = (
    "tree",
    "node",
    "slot",
    "threshold",
    "left_node",
    "right_node",
    "leaf_value",
    "cover",
)


def nodes(*rows: tuple) -> list[dict]:
    return [dict(zip(NODE_FIELDS, row, strict=True)) for row in rows]


def make_model_row(
    role: str, champions: list[str], tree_nodes: list[dict], weight: float
) -> dict:
    """Build a row with the columns of all four model tables."""
    weights = [weight] * (16 + len(champions))
    return {
        "role": role,
        "means": [0.0] * 16,
        "scales": [1.0] * 16,
        "champions": champions,
        "intercept": 0.0,
        "weights": weights,
        "nodes": tree_nodes,
        "layers": [{"weights": [weights], "biases": [0.0]}],
        "background": [[0.0] * len(weights)],
    }


@pytest.fixture(scope="module")
def unusual_dir(spark, empty_dir, tmp_path_factory) -> str:
    """Edge-case models for roles 'ADC' and '', covering no champions, splits or hidden layers, and unordered nodes."""
    stump = nodes(
        (4, 9, -1, 0.0, -1, -1, 0.25, 3),
        (4, 0, LEVEL_SLOT, 2.0, 9, 1, 0.0, 4),
        (4, 1, -1, 0.0, -1, -1, 1.0, 1),
    )
    models = [
        make_model_row("ADC", ["c"], stump, -100.0),
        make_model_row("", [], nodes((0, 0, -1, 0.0, -1, -1, 0.5, 1)), 0.0),
    ]
    tables = {
        table_name(family): pa.Table.from_pylist(
            models, to_arrow_schema(table_schema(family))
        )
        for family in FAMILIES
    }
    rows = make_player_rows(
        {"role": "ADC", "level": 2},
        {"role": "ADC", "level": 3, "champion_name": None},
        {"role": ""},
        {"role": "Top"},
    )
    data_dir = tmp_path_factory.mktemp("unusual")
    return write_tables(
        data_dir, empty_dir, player_games=make_arrow_table(PLAYER_GAMES, rows), **tables
    )


def test_value_at_threshold_goes_left_and_half_probability_predicts_loss(
    spark, unusual_dir
):
    scored_df = scoring.win_probability(spark, unusual_dir)
    assert_same_rows(scored_df, run_sql(unusual_dir, scoring_sql.WIN_PROBABILITY))
    forest_predictions = collect_sorted_tuples(
        scored_df.where("family = 'forest'"), "row_id", "probability", "prediction"
    )
    assert forest_predictions == [(0, 0.25, 0), (1, 1.0, 1), (2, 0.5, 0)]


@pytest.mark.parametrize("family", FAMILIES)
def test_trains_on_minimum_of_ten_rows_per_class(spark, empty_dir, tmp_path, family):
    """Top has constant features, and Mid has perfectly separable labels."""
    rows = [{"win": win} for win in [0, 1] * 10]
    rows += [
        {"role": "Mid", "win": win, "level": 5 + win, "champion_name": f"c{win}"}
        for win in [0, 1] * 10
    ]
    data_dir = write_tables(
        tmp_path,
        empty_dir,
        player_games=make_arrow_table(PLAYER_GAMES, make_player_rows(*rows)),
    )
    candidates = [19, 37] if family == "boosted" else None
    results_df = getattr(training, f"grid_search_{family}")(
        spark, data_dir, candidates=candidates
    )
    best_f1_by_role = dict(
        collect_sorted_tuples(results_df.where("is_best"), "role", "mean_f1")
    )
    assert best_f1_by_role["Mid"] == 1
    assert best_f1_by_role["Top"] < 0.7
