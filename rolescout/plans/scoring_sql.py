"""DuckDB SQL equivalents of the scoring jobs, run against views named after the input and model tables."""

from rolescout.plans.features_sql import FEATURE_TABLE, repeat_template, unpivot_stats
from rolescout.schema import FAMILIES, FEATURES


def encoded_rows_sql(family: str) -> str:
    """Build a query that encodes a ``slots`` feature vector for each row whose role has a model in ``family``."""
    return f"""
    SELECT row_id, role, win,
           [{repeat_template("({name} - means[{number}]) / scales[{number}]", FEATURES)}]
           || list_transform(champions, lambda known: (known IS NOT DISTINCT FROM champion_name)::DOUBLE) AS slots
    FROM ({FEATURE_TABLE}) JOIN {family}_models USING (role)
    """


def _tree_traversal_sql(family: str) -> str:
    return f"""
    WITH RECURSIVE encoded AS MATERIALIZED ({encoded_rows_sql(family)}),
    nodes AS MATERIALIZED (SELECT role, unnest(nodes, recursive := true) FROM {family}_models),
    visited AS (
        SELECT row_id, role, tree, node FROM encoded JOIN nodes USING (role) WHERE node = 0
        UNION ALL
        SELECT row_id, role, tree, if(slots[slot + 1] <= threshold, left_node, right_node)
        FROM visited JOIN nodes USING (role, tree, node) JOIN encoded USING (row_id, role) WHERE slot >= 0
    )
    SELECT row_id, role, win, sum(leaf_value) AS leaf_sum, avg(leaf_value) AS leaf_mean
    FROM visited JOIN nodes USING (role, tree, node) JOIN encoded USING (row_id, role) WHERE slot < 0 GROUP BY ALL
    """


def _sigmoid_sql(log_odds: str) -> str:
    return f"1 / (1 + exp(-({log_odds})))"


def _predictions_sql(family: str, probability_expr: str, source_sql: str) -> str:
    return f"""
    SELECT row_id, '{family}' AS family, role, win, {probability_expr} AS probability, (probability > 0.5)::INT AS prediction
    FROM ({source_sql}) JOIN {family}_models USING (role)
    """


_FINAL_ACTIVATIONS = f"""
WITH RECURSIVE activations AS (
    SELECT row_id, role, win, 1 AS layer, slots AS units FROM ({encoded_rows_sql("perceptron")})
    UNION ALL
    SELECT row_id, role, win, layer + 1, list_transform(
        list_zip(layers[layer].weights, layers[layer].biases),
        lambda unit: greatest(unit[2] + list_dot_product(unit[1], units), if(layer < len(layers), 0, '-inf'::DOUBLE))
    )
    FROM activations JOIN perceptron_models USING (role) WHERE layer <= len(layers)
)
SELECT row_id, role, win, arg_max(units, layer) AS units FROM activations GROUP BY ALL
"""

BOOSTED_PREDICTIONS = _predictions_sql(
    "boosted", _sigmoid_sql("intercept + leaf_sum"), _tree_traversal_sql("boosted")
)

BOOSTED_PROBABILITIES = (
    f"SELECT row_id, role, probability, prediction FROM ({BOOSTED_PREDICTIONS})"
)

WIN_PROBABILITY = " UNION ALL ".join(
    [
        _predictions_sql(
            "logistic",
            _sigmoid_sql("intercept + list_dot_product(weights, slots)"),
            encoded_rows_sql("logistic"),
        ),
        _predictions_sql("forest", "leaf_mean", _tree_traversal_sql("forest")),
        BOOSTED_PREDICTIONS,
        _predictions_sql("perceptron", _sigmoid_sql("units[1]"), _FINAL_ACTIVATIONS),
    ]
)

_METRICS = """
count(*) AS num_rows, avg((prediction = win)::INT) AS accuracy,
coalesce(2 * sum(win * prediction) / nullif(sum(win + prediction), 0), 0) AS f1
"""

MODEL_METRICS = (
    f"SELECT role, family, {_METRICS} FROM ({WIN_PROBABILITY}) GROUP BY role, family"
)

_GAME_MONTHS = """
SELECT game_id, strftime(make_timestamp(epoch_us(min(started_at))), '%Y-%m') AS month
FROM game_metadata GROUP BY game_id
"""

MODEL_METRICS_BY_PERIOD = f"""
SELECT role, family, period, {_METRICS}
FROM (
    SELECT scored.*, unnest(['all', month]) AS period
    FROM ({WIN_PROBABILITY}) AS scored JOIN player_games USING (row_id) LEFT JOIN ({_GAME_MONTHS}) USING (game_id)
)
WHERE period IS NOT NULL GROUP BY role, family, period
"""

MODEL_CALIBRATION = f"""
SELECT *, sum(abs(win_rate - mean_probability) * num_rows) OVER model / sum(num_rows) OVER model AS calibration_error
FROM (
    SELECT role, family, least(floor(10 * probability), 9)::INT AS bin, count(*) AS num_rows,
           avg(probability) AS mean_probability, avg(win) AS win_rate
    FROM ({WIN_PROBABILITY}) GROUP BY ALL
)
WINDOW model AS (PARTITION BY role, family)
"""

_FAMILY_COLUMNS = """
max(accuracy) FILTER (family = '{name}') AS {name}_accuracy, max(f1) FILTER (family = '{name}') AS {name}_f1
"""

METRICS_REPORT = f"SELECT role, {repeat_template(_FAMILY_COLUMNS, FAMILIES)} FROM ({MODEL_METRICS}) GROUP BY role"

BEST_MODEL_PER_ROLE = f"""
SELECT role, family, accuracy, f1 FROM ({MODEL_METRICS})
WINDOW best_first AS (PARTITION BY role ORDER BY f1 DESC, list_position([{repeat_template("'{name}'", FAMILIES)}], family))
QUALIFY row_number() OVER best_first = 1
"""

CONFUSION_MATRIX = f"""
WITH cells AS (
    SELECT role, family, unnest([0, 0, 1, 1]) AS win, unnest([0, 1, 0, 1]) AS prediction FROM ({BEST_MODEL_PER_ROLE})
)
SELECT role, win AS actual, prediction AS predicted, family, count(row_id) AS row_count
FROM cells LEFT JOIN ({WIN_PROBABILITY}) USING (role, family, win, prediction) GROUP BY ALL
"""

_PREDICTIONS_WITH_FEATURES = f"SELECT * FROM ({BOOSTED_PREDICTIONS}) JOIN ({FEATURE_TABLE}) USING (row_id, role, win)"

ERROR_PROFILE = f"""
SELECT role, win, prediction, stat AS feature, count(*) AS num_rows, avg(value) AS mean_value
FROM ({unpivot_stats(_PREDICTIONS_WITH_FEATURES, FEATURES)}) GROUP BY ALL
"""

WORST_ERRORS = f"""
SELECT role, if(win = 0, 'false_positive', 'false_negative') AS error_kind,
       row_number() OVER (PARTITION BY role, win ORDER BY if(win = 0, -1, 1) * probability, row_id)::INT AS place,
       row_id, game_id, player_name, champion_name, kda, probability
FROM ({_PREDICTIONS_WITH_FEATURES}) WHERE prediction <> win QUALIFY place <= 10
"""

GAME_LEAGUES = "SELECT DISTINCT game_id, league_name FROM game_metadata WHERE league_name IS NOT NULL"

METRICS_BY_LEAGUE = f"""
SELECT league_name, {_METRICS} FROM ({_PREDICTIONS_WITH_FEATURES}) JOIN ({GAME_LEAGUES}) USING (game_id) GROUP BY league_name
"""
