"""DuckDB SQL equivalents of the ranking jobs, run against views named after the input and model tables."""

from rolescout.plans.features_sql import FEATURE_TABLE, ROLES_SQL_LIST
from rolescout.plans.scoring_sql import BOOSTED_PREDICTIONS, GAME_LEAGUES


def _percentile_sql(column: str) -> str:
    return f"""
    CASE WHEN role IS NOT NULL AND {column} IS NOT NULL THEN
        (rank() OVER (PARTITION BY role ORDER BY {column}) + (count(*) OVER (PARTITION BY role, {column}) - 1) / 2)
        / count(*) OVER (PARTITION BY role)
    END AS performance_percentile
    """


def _leaderboard_sql(source_sql: str, score_column: str, extra_aggs: str = "") -> str:
    return f"""
    WITH scored AS MATERIALIZED ({source_sql}), roles AS (
        SELECT player_name, first(role ORDER BY times DESC, role) AS primary_role
        FROM (SELECT player_name, role, count(*) AS times FROM scored WHERE role IS NOT NULL GROUP BY ALL) GROUP BY ALL
    )
    SELECT player_name, primary_role, count(game_id) AS num_games, avg({score_column}) AS mean_score,
           median({score_column}) AS median_score, stddev_samp({score_column}) AS std_score,
           row_number() OVER (ORDER BY round(avg({score_column}), 6) DESC NULLS LAST, player_name) AS place, {extra_aggs}
    FROM scored LEFT JOIN roles USING (player_name) WHERE player_name IS NOT NULL
    GROUP BY player_name, primary_role HAVING num_games >= 10
    """


_OUTCOME_SCORES = f"SELECT *, {_percentile_sql('win')} FROM ({FEATURE_TABLE})"

_MODEL_SCORES = f"""
SELECT *, {_percentile_sql("probability")}
FROM ({FEATURE_TABLE}) LEFT JOIN ({BOOSTED_PREDICTIONS}) USING (row_id, role, win)
"""

PERFORMANCE_PERCENTILE = (
    f"SELECT row_id, role, win, performance_percentile FROM ({_OUTCOME_SCORES})"
)

PLAYER_LEADERBOARD = _leaderboard_sql(_OUTCOME_SCORES, "performance_percentile")

LEADERBOARD_WITH_TOTALS = _leaderboard_sql(
    _OUTCOME_SCORES,
    "performance_percentile",
    "avg(kda) AS mean_kda, sum(player_dragon_kills)::BIGINT AS total_dragon_kills",
)

LEADERBOARD_OF_FIVE_ROLES = (
    f"SELECT * FROM ({PLAYER_LEADERBOARD}) WHERE primary_role IN {ROLES_SQL_LIST}"
)

LEADERBOARD_BY_KDA = _leaderboard_sql(FEATURE_TABLE, "kda")

TOP_PLAYERS = f"""
SELECT place, player_name, primary_role, num_games, mean_score FROM ({PLAYER_LEADERBOARD}) WHERE place <= 10
"""

TOP_PLAYERS_BY_ROLE = f"""
SELECT primary_role, row_number() OVER (PARTITION BY primary_role ORDER BY place)::INT AS role_place,
       player_name, num_games, mean_score
FROM ({LEADERBOARD_OF_FIVE_ROLES}) QUALIFY role_place <= 5
"""

MODEL_PERCENTILE = (
    f"SELECT row_id, role, probability, performance_percentile FROM ({_MODEL_SCORES})"
)

MODEL_LEADERBOARD = _leaderboard_sql(
    _MODEL_SCORES, "performance_percentile", "avg(probability) AS mean_probability"
)

RANKING_COMPARISON = f"""
SELECT player_name, o.primary_role, o.num_games, o.mean_score AS outcome_score, o.place AS outcome_place,
       m.mean_score AS model_score, m.place AS model_place, o.place - m.place AS places_gained
FROM ({PLAYER_LEADERBOARD}) AS o JOIN ({MODEL_LEADERBOARD}) AS m USING (player_name)
"""

TOP_PLAYERS_BY_LEAGUE = f"""
WITH candidates AS (
    SELECT league_name, player_name, count(*) AS num_games, avg(performance_percentile) AS mean_score
    FROM ({_MODEL_SCORES}) JOIN ({GAME_LEAGUES}) USING (game_id) WHERE player_name IS NOT NULL
    GROUP BY ALL HAVING num_games >= 10 AND mean_score IS NOT NULL
)
SELECT league_name,
       row_number() OVER (PARTITION BY league_name ORDER BY round(mean_score, 6) DESC, player_name)::INT AS place,
       player_name, num_games, mean_score
FROM candidates QUALIFY place <= 5
"""
