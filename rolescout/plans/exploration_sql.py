"""DuckDB reference queries for the exploration jobs, run against views named after the input tables."""

from rolescout.plans.features_sql import (
    FEATURE_TABLE,
    ROLES_SQL_LIST,
    OUTLIER_CAPS,
    ROWS_WITH_RATES,
    repeat_template,
    unpivot_stats,
)
from rolescout.schema import CORRELATION_STATS, DENSITY_RATES, HISTOGRAM_STATS, STATS

CLASS_BALANCE = """
SELECT win, count(*) AS row_count, row_number() OVER (ORDER BY count(*) DESC, win)::INT AS place
FROM player_games WHERE win IS NOT NULL GROUP BY win
"""

HISTOGRAM_BY_OUTCOME = f"""
WITH measured AS (
    SELECT outcome_label, unnest([{repeat_template("'{name}'", HISTOGRAM_STATS)}]) AS stat,
           unnest([{repeat_template("{name}::HUGEINT", HISTOGRAM_STATS)}]) AS value
    FROM ({ROWS_WITH_RATES})
), ranges AS (
    SELECT stat, min(value) AS low, max(value) - min(value) AS span FROM measured WHERE value IS NOT NULL GROUP BY stat
), counts AS (
    SELECT stat, outcome_label, if(span = 0, 0, least(20 * (value - low) // span, 19)) AS bin, count(*) AS hits
    FROM measured JOIN ranges USING (stat) WHERE value IS NOT NULL GROUP BY ALL
), bins AS (
    SELECT *, unnest(range(20)) AS bin FROM (SELECT *, unnest(['Win', 'Loss']) AS outcome_label FROM ranges)
)
SELECT stat, outcome_label, bin::INT AS bin, low + bin * span / 20 AS bin_low, low + (bin + 1) * span / 20 AS bin_high,
       coalesce(hits, 0) AS row_count
FROM bins LEFT JOIN counts USING (stat, outcome_label, bin)
"""

CORRELATION_MATRIX = f"""
WITH measured AS (
    SELECT row_id, stat, value FROM ({unpivot_stats(ROWS_WITH_RATES, CORRELATION_STATS)}) WHERE value IS NOT NULL
), paired AS (
    SELECT a.stat AS stat_a, b.stat AS stat_b, count(*) AS pair_count,
           if(min(a.value) < max(a.value) AND min(b.value) < max(b.value), corr(a.value, b.value), NULL) AS r
    FROM measured AS a JOIN measured AS b USING (row_id) GROUP BY a.stat, b.stat
), cells AS (
    SELECT stat_a, unnest([{repeat_template("'{name}'", CORRELATION_STATS)}]) AS stat_b
    FROM (VALUES {repeat_template("('{name}')", CORRELATION_STATS)}) AS stats(stat_a)
)
SELECT stat_a, stat_b, coalesce(pair_count, 0) AS pair_count, r FROM cells LEFT JOIN paired USING (stat_a, stat_b)
"""

DENSITY_BY_OUTCOME = f"""
WITH measured AS (
    SELECT stat AS rate, outcome_label, value FROM ({unpivot_stats(ROWS_WITH_RATES, DENSITY_RATES)}) WHERE value IS NOT NULL
), curves AS (
    SELECT rate, outcome_label, min(value) AS low, max(value) AS high,
           stddev_samp(value) * pow(count(*), -0.2) AS bandwidth
    FROM measured GROUP BY ALL HAVING low < high
), points AS (
    SELECT *, low - 3 * bandwidth + point * (high - low + 6 * bandwidth) / 199 AS x
    FROM (SELECT *, unnest(range(200))::INT AS point FROM curves)
), estimates AS (
    SELECT rate, outcome_label, point, x, bandwidth,
           avg(exp(-pow((x - value) / bandwidth, 2) / 2) / (bandwidth * sqrt(2 * pi()))) AS estimate
    FROM points JOIN measured USING (rate, outcome_label) GROUP BY ALL
)
SELECT rate, outcome_label, point, x, if(estimate < 1e-12, 0, estimate) AS density, bandwidth FROM estimates
"""

OUTCOMES_BY_LEAGUE = """
SELECT league_name, win, count(*) AS num_games
FROM (SELECT DISTINCT game_id, win FROM player_games WHERE win IN (0, 1)) JOIN game_metadata USING (game_id)
WHERE league_name IS NOT NULL GROUP BY ALL
"""

ROLE_PROFILE = f"""
SELECT role, stat, count(value) AS value_count, avg(value) AS mean_value,
       avg(value) FILTER (win = 1) AS win_mean, avg(value) FILTER (win = 0) AS loss_mean
FROM ({unpivot_stats(ROWS_WITH_RATES, STATS)}) WHERE role IS NOT NULL GROUP BY ALL
"""

DRAGON_CONTROL = f"""
SELECT role, player_dragon_kills, count(*) AS num_rows, sum(win)::BIGINT AS wins, avg(win) AS win_rate
FROM ({FEATURE_TABLE}) WHERE role IN {ROLES_SQL_LIST} GROUP BY ALL
"""

EXPLORATION_REPORT = f"""
SELECT 'balance' AS section, '' AS subject, '' AS series, win AS ordinal, row_count::DOUBLE AS amount
FROM ({CLASS_BALANCE})
UNION ALL SELECT 'histogram', stat, outcome_label, bin, row_count FROM ({HISTOGRAM_BY_OUTCOME})
UNION ALL SELECT 'correlation', stat_a, stat_b, 0, r FROM ({CORRELATION_MATRIX})
UNION ALL SELECT 'density', rate, outcome_label, point, density FROM ({DENSITY_BY_OUTCOME})
UNION ALL SELECT 'cap', stat, '', 0, cap FROM ({OUTLIER_CAPS})
UNION ALL SELECT 'league', league_name, '', win, num_games FROM ({OUTCOMES_BY_LEAGUE})
"""
