"""DuckDB reference queries for the data quality jobs, run against views named after the input tables."""

from rolescout.plans.features_sql import (
    FEATURE_TABLE,
    ROWS_WITH_RATES,
    repeat_template,
    unpivot_stats,
)
from rolescout.schema import FEATURES, MATCH_TABLES, RATES, STATS

TABLE_PROFILE = repeat_template(
    """
    SELECT '{name}' AS table_name, (SELECT count(*) FROM {name}) AS row_count, count(*)::INT AS column_count,
           string_agg(column_name, ', ' ORDER BY ordinal_position) AS column_names
    FROM information_schema.columns WHERE table_name = '{name}'
    """,
    [table.name for table in MATCH_TABLES],
    "UNION ALL",
)

MISSING_COUNTS = f"""
SELECT feature, count(stat) AS missing_count
FROM (VALUES {repeat_template("('{name}')", FEATURES)}) AS features(feature)
LEFT JOIN ({unpivot_stats(ROWS_WITH_RATES, [*STATS, *RATES])}) ON stat = feature AND value IS NULL
GROUP BY feature
"""

DROPPED_ROWS = f"""
WITH gaps AS (
    SELECT row_id, concat_ws(',', {repeat_template("if({name} IS NULL, '{name}', NULL)", [*STATS, *RATES])}) AS missing_features
    FROM ({ROWS_WITH_RATES})
)
SELECT row_id, game_id, player_id,
       CASE WHEN win IS NULL THEN 'missing_label' WHEN win IN (0, 1) THEN 'missing_feature'
            ELSE 'invalid_label' END AS reason,
       missing_features
FROM player_games LEFT JOIN gaps USING (row_id) WHERE row_id NOT IN (SELECT row_id FROM ({FEATURE_TABLE}))
"""

GAME_INTEGRITY_AUDIT = """
WITH played AS (
    SELECT game_id, count(*) AS player_rows, count(DISTINCT player_id) AS distinct_players,
           count(*) FILTER (win = 1) AS win_rows, count(*) FILTER (win = 0) AS loss_rows
    FROM player_games GROUP BY game_id
), listed AS (
    SELECT game_id, count(*) AS metadata_rows FROM game_metadata GROUP BY game_id
), logged AS (
    SELECT e.game_id, count(*) AS event_rows,
           count(*) FILTER (event_type = 'drake_kill' AND player_id IS NULL) AS unmatched_dragon_kills
    FROM game_events AS e
    LEFT JOIN (SELECT DISTINCT game_id, player_id FROM player_games) AS p
           ON p.game_id = e.game_id AND player_id = killer_id
    GROUP BY e.game_id
), games AS (
    SELECT game_id, coalesce(COLUMNS('_rows$|_players$|_kills$'), 0)
    FROM played FULL JOIN listed USING (game_id) FULL JOIN logged USING (game_id) WHERE game_id IS NOT NULL
)
SELECT *, [player_rows, distinct_players, win_rows, loss_rows, metadata_rows] = [10, 10, 5, 5, 1]
          AND event_rows > 0 AS is_complete
FROM games
"""
