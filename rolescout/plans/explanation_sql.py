"""DuckDB reference query for linear attributions. Tree and perceptron attributions are impractical in SQL."""

from rolescout.plans.features_sql import repeat_template
from rolescout.plans.scoring_sql import encoded_rows_sql
from rolescout.schema import FEATURES

LINEAR_ATTRIBUTIONS = f"""
WITH terms AS (
    SELECT row_id, role, intercept, generate_subscripts(slots, 1) AS number, unnest(slots) AS value,
           unnest(weights) AS weight
    FROM ({encoded_rows_sql("logistic")}) JOIN logistic_models USING (role)
), centred AS (
    SELECT *, avg(value) OVER (PARTITION BY role, number) AS average, weight * (value - average) AS phi FROM terms
)
SELECT row_id, role, intercept + sum(weight * average) AS base_value, intercept + sum(weight * value) AS model_output,
       {repeat_template("sum(phi) FILTER (number = {number}) AS phi_{name}", FEATURES)},
       coalesce(sum(phi) FILTER (number > 16), 0) AS phi_champion
FROM centred GROUP BY row_id, role, intercept
"""
