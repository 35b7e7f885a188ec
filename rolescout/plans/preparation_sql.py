"""DuckDB reference queries for the fold and encoding jobs, run against views named after the input tables."""

from rolescout.plans.features_sql import (
    FEATURE_TABLE,
    ROLES_SQL_LIST,
    repeat_template,
    unpivot_stats,
)
from rolescout.schema import FEATURES

_ROWS_WITH_FOLDS = f"""
SELECT *, fold < 2 AS is_train FROM (
    SELECT *, (ntile(3) OVER (PARTITION BY role, win ORDER BY row_id) - 1)::INT AS fold
    FROM ({FEATURE_TABLE}) WHERE role IN {ROLES_SQL_LIST}
)
"""

STRATIFIED_FOLDS = f"SELECT row_id, role, win, fold FROM ({_ROWS_WITH_FOLDS})"

STANDARDIZE_FEATURES = f"""
WITH folded AS ({_ROWS_WITH_FOLDS}), scaling AS (
    SELECT role, {repeat_template("avg({name}) AS {name}_mean", FEATURES)},
           {repeat_template("if(min({name}) = max({name}), 1, stddev_pop({name})) AS {name}_scale", FEATURES)}
    FROM folded WHERE is_train GROUP BY role
)
SELECT row_id, role, is_train, {repeat_template("({name} - {name}_mean) / {name}_scale AS {name}", FEATURES)}
FROM folded JOIN scaling USING (role)
"""

ONE_HOT_CHAMPIONS = f"""
WITH folded AS ({_ROWS_WITH_FOLDS}), categories AS (
    SELECT role, list(champion_name ORDER BY champion_name NULLS LAST) AS champions
    FROM (SELECT DISTINCT role, champion_name FROM folded WHERE is_train) GROUP BY role
)
SELECT row_id, role, is_train, champion_name, list_position(champions, champion_name) - 1 AS category_index,
       len(champions)::INT AS num_categories
FROM folded JOIN categories USING (role)
"""

ENCODE_FEATURES = f"""
SELECT row_id, list_position([{repeat_template("'{name}'", FEATURES)}], stat) - 1 AS slot, role, is_train,
       stat AS feature, value AS slot_value
FROM ({unpivot_stats(STANDARDIZE_FEATURES, FEATURES)})
UNION ALL
SELECT row_id, 16 + category_index, role, is_train, 'champion_name_' || coalesce(champion_name, 'nan'), 1
FROM ({ONE_HOT_CHAMPIONS}) WHERE category_index IS NOT NULL
"""
