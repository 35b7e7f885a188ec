"""DuckDB reference queries for the feature jobs, run against views named after the input tables."""

from collections.abc import Iterable

from rolescout.schema import CAPPED_STATS, FEATURES, ROLES


def repeat_template(template: str, names: Iterable[str], separator: str = ", ") -> str:
    """Repeat a SQL template for each name, substituting ``{name}`` and its 1-based position, ``{number}``."""
    return separator.join(
        template.format(name=name, number=number)
        for number, name in enumerate(names, start=1)
    )


ROLES_SQL_LIST = f"""({repeat_template("'{name}'", ROLES)})"""

ROWS_WITH_RATES = """
SELECT *, CASE win WHEN 1 THEN 'Win' ELSE 'Loss' END AS outcome_label,
       game_length / 60::DOUBLE AS game_length_min,
       player_kills / nullif(game_length_min, 0) AS kills_per_min,
       gold_earned / nullif(game_length_min, 0) AS gold_per_min,
       total_damage_dealt_to_champions / nullif(game_length_min, 0) AS damage_to_champ_per_min
FROM player_games WHERE win IN (0, 1)
"""

PER_MINUTE_RATES = f"""
SELECT row_id, win, outcome_label, game_length_min, kills_per_min, gold_per_min, damage_to_champ_per_min
FROM ({ROWS_WITH_RATES})
"""


def unpivot_stats(query: str, columns: Iterable[str]) -> str:
    """Build SQL that unpivots the given columns into ``stat`` and ``value`` pairs, including nulls."""
    columns = list(columns)
    return f"""
    SELECT *, unnest([{repeat_template("'{name}'", columns)}]) AS stat, unnest([{repeat_template("{name}::DOUBLE", columns)}]) AS value
    FROM ({query})
    """


OUTLIER_CAPS = f"""
WITH measured AS (
    SELECT stat, count(value) AS value_count, quantile_cont(value, 0.99::DOUBLE) AS cap
    FROM ({unpivot_stats(ROWS_WITH_RATES, CAPPED_STATS)}) GROUP BY stat
)
SELECT stat, coalesce(value_count, 0) AS value_count, cap
FROM (VALUES {repeat_template("('{name}')", CAPPED_STATS)}) AS capped(stat) LEFT JOIN measured USING (stat)
"""

OUTLIER_FLAGS = f"""
SELECT row_id, stat, game_id, player_name, role, value AS raw_value, cap
FROM ({unpivot_stats(ROWS_WITH_RATES, CAPPED_STATS)}) JOIN ({OUTLIER_CAPS}) USING (stat) WHERE value > cap
"""

_CAPPED_ROWS = f"""
WITH caps AS MATERIALIZED (
    SELECT {repeat_template("max(cap) FILTER (stat = '{name}') AS {name}_cap", CAPPED_STATS)} FROM ({OUTLIER_CAPS})
)
SELECT rated.* REPLACE ({repeat_template("if({name} > {name}_cap, {name}_cap, {name}) AS {name}", CAPPED_STATS)})
FROM ({ROWS_WITH_RATES}) AS rated, caps
"""

CAP_OUTLIERS = (
    f"SELECT row_id, {repeat_template('{name}', CAPPED_STATS)} FROM ({_CAPPED_ROWS})"
)

DRAGON_KILL_COUNTS = """
SELECT game_id, killer_id, count(*) AS player_dragon_kills FROM game_events
WHERE event_type = 'drake_kill' AND game_id IS NOT NULL AND killer_id IS NOT NULL GROUP BY ALL
"""

OBJECTIVE_CONTRIBUTIONS = """
SELECT row_id, p.game_id, player_id,
       count(*) FILTER (event_type = 'drake_kill') AS player_dragon_kills,
       count(*) FILTER (event_type = 'baron_kill') AS player_baron_kills,
       count(*) FILTER (event_type = 'herald_kill') AS player_herald_kills,
       count(*) FILTER (event_type = 'tower_kill') AS player_tower_kills
FROM player_games AS p LEFT JOIN game_events AS e ON e.game_id = p.game_id AND killer_id = player_id
GROUP BY ALL
"""

DRAGON_FEATURE = f"""
SELECT row_id, game_id, player_id, player_dragon_kills FROM ({OBJECTIVE_CONTRIBUTIONS})
WHERE row_id IN (SELECT row_id FROM player_games WHERE win IN (0, 1))
"""

FEATURE_TABLE = f"""
SELECT row_id, capped.game_id, capped.player_id, player_name, role, champion_name, win, {repeat_template("{name}", FEATURES)},
       (player_kills + player_assists) / if(player_deaths = 0, 1, player_deaths) AS kda
FROM ({_CAPPED_ROWS}) AS capped JOIN ({OBJECTIVE_CONTRIBUTIONS}) USING (row_id)
WHERE {repeat_template("{name} IS NOT NULL", FEATURES, " AND ")}
"""
