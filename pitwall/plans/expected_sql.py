"""Expected results as SQL (DuckDB dialect) for some queries.

Each constant is an independent statement of a query's result, written over
the landed tables registered as views under their own names. The tests run
it in DuckDB and compare with the Spark job. The building blocks below spell
out the shared rules once: valid responses, records, numbers from JSON
numbers or numeric text, and current (latest-fetched) records.
"""


def _valid(table: str) -> str:
    # Valid responses, each response_id once: status 200, body one JSON object with a response array.
    return f"""SELECT DISTINCT response_id, request, fetched_at, body FROM {table}
    WHERE http_status = 200
      AND CASE WHEN json_valid(body) THEN json_type(body) = 'OBJECT'
               AND json_type(body, '$.response') = 'ARRAY' ELSE false END"""


def _records(table: str) -> str:
    # One row per element of response, with its position.
    return f"""SELECT response_id, request, fetched_at,
           unnest(json_extract(body, '$.response[*]')) AS rec,
           unnest(range(CAST(json_array_length(body, '$.response') AS BIGINT))) AS pos
    FROM ({_valid(table)})"""


def _num(expr: str) -> str:
    # A JSON number or numeric text as a double; anything else null.
    return (f"CASE WHEN regexp_full_match({expr}, '\\s*[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?\\s*') "
            f"THEN CAST(trim({expr}) AS DOUBLE) END")


def _get(path: str) -> str:
    return f"json_extract_string(rec, '$.{path}')"


def _long(path: str) -> str:
    # An integer: integral numbers only (a fractional value is null).
    v = _num(_get(path))
    return f"CASE WHEN {v} = floor({v}) THEN CAST({v} AS BIGINT) END"


CURRENT_STANDINGS_CTE = f"""
standing_records AS (
    SELECT response_id, fetched_at, pos,
           {_long('season')} AS season, {_long('driver.id')} AS driver_id,
           {_long('team.id')} AS team_id, {_num(_get('points'))} AS points,
           {_long('wins')} AS wins, {_long('position')} AS position,
           {_get('driver.name')} AS driver_name, {_get('team.name')} AS team_name
    FROM ({_records('driver_standing_responses')}) WHERE json_type(rec) <> 'NULL'
),
current_standings AS (
    SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY season, driver_id
                   ORDER BY fetched_at DESC, response_id DESC, pos) AS rn FROM standing_records) WHERE rn = 1
)"""

CURRENT_RACES_CTE = f"""
race_records AS (
    SELECT response_id, request, fetched_at, pos,
           {_long('id')} AS id, {_long('season')} AS season, {_get('status')} AS status,
           {_long('circuit.id')} AS circuit_id, {_long('competition.id')} AS competition_id,
           {_get('weather')} AS weather, {_get('date')} AS date,
           {_long('fastest_lap.driver.id')} AS fastest_lap_driver_id
    FROM ({_records('race_responses')}) WHERE json_type(rec) <> 'NULL'
),
current_races AS (
    SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY id
                   ORDER BY fetched_at DESC, response_id DESC, pos) AS rn
                   FROM race_records WHERE id IS NOT NULL) WHERE rn = 1
)"""

# Each team's share of its season's driver points.
TEAM_POINTS_SHARE_SQL = f"""
WITH {CURRENT_STANDINGS_CTE},
per_team AS (
    SELECT season, team_id, coalesce(sum(points), 0) AS points
    FROM current_standings WHERE team_id IS NOT NULL GROUP BY season, team_id
)
SELECT season, team_id, points,
       CASE WHEN sum(points) OVER (PARTITION BY season) <> 0
            THEN points / sum(points) OVER (PARTITION BY season) END AS share
FROM per_team
"""

# Running total of each driver's points over their seasons.
CUMULATIVE_DRIVER_POINTS_SQL = f"""
WITH {CURRENT_STANDINGS_CTE}
SELECT driver_id, season, points,
       coalesce(sum(points) OVER (PARTITION BY driver_id ORDER BY season
                ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW), 0) AS cumulative
FROM current_standings
"""

# Completed current races per circuit and reported weather.
WEATHER_BY_CIRCUIT_SQL = f"""
WITH {CURRENT_RACES_CTE}
SELECT circuit_id, coalesce(weather, 'unknown') AS weather, count(DISTINCT id) AS races
FROM current_races WHERE status = 'Completed'
GROUP BY circuit_id, coalesce(weather, 'unknown')
"""

# First and last time each status of each race was seen.
RACE_STATUS_HISTORY_SQL = f"""
WITH {CURRENT_RACES_CTE}
SELECT id AS race_id, status, min(fetched_at) AS first_seen, max(fetched_at) AS last_seen,
       count(*) AS observations
FROM race_records WHERE id IS NOT NULL AND status IS NOT NULL
GROUP BY id, status
"""

# Drivers by completed races in which they set the fastest lap (names from the driver feed).
FASTEST_LAP_COUNTS_SQL = f"""
WITH {CURRENT_RACES_CTE}
SELECT fastest_lap_driver_id AS driver_id, count(DISTINCT id) AS fastest_laps, count(DISTINCT season) AS seasons
FROM current_races WHERE status = 'Completed' AND fastest_lap_driver_id IS NOT NULL
GROUP BY fastest_lap_driver_id
"""

# The three leading drivers of each season.
SEASON_LEADERS_EXPECTED_SQL = f"""
WITH {CURRENT_STANDINGS_CTE}
SELECT * FROM (
  SELECT season, CAST(row_number() OVER (PARTITION BY season
         ORDER BY points DESC NULLS LAST, wins DESC NULLS LAST, driver_id) AS INTEGER) AS rank,
         driver_id, driver_name, team_name, points, wins
  FROM current_standings) WHERE rank <= 3
"""


def _all_feeds(columns: str) -> str:
    feeds = ["competition", "circuit", "team", "driver", "race", "driver_standing", "team_standing"]
    return " UNION ALL ".join(f"SELECT '{f}' AS feed, {columns} FROM {f}_responses" for f in feeds)


# Responses that landed more than an hour after they were fetched.
LATE_LANDING_SQL = f"""
SELECT DISTINCT feed, response_id, request, fetched_at, landed_at,
       CAST(floor(epoch_us(landed_at) / 1e6 - epoch_us(fetched_at) / 1e6) AS BIGINT) AS delay_seconds
FROM ({_all_feeds('response_id, request, fetched_at, landed_at')})
WHERE epoch_us(landed_at) - epoch_us(fetched_at) > CAST(3600000000 AS BIGINT)
"""


def _latest_records(table: str, path: str = "$.response[*]") -> str:
    # Latest non-null record per id (later fetch, then larger response id, then earlier position).
    return f"""SELECT * FROM (
      SELECT rec, row_number() OVER (PARTITION BY {_long('id')}
             ORDER BY fetched_at DESC, response_id DESC, pos) AS rn
      FROM (SELECT response_id, fetched_at, unnest(json_extract(body, '{path}')) AS rec,
                   unnest(range(CAST(len(json_extract(body, '{path}')) AS BIGINT))) AS pos
            FROM ({_valid(table)}))
      WHERE json_type(rec) <> 'NULL') WHERE rn = 1"""


CURRENT_TEAM_STANDINGS_CTE = f"""
team_records AS (
    SELECT response_id, fetched_at, pos,
           {_long('season')} AS season, {_long('team.id')} AS team_id,
           {_num(_get('points'))} AS points, {_long('position')} AS position
    FROM ({_records('team_standing_responses')}) WHERE json_type(rec) <> 'NULL'
),
current_team_standings AS (
    SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY season, team_id
                   ORDER BY fetched_at DESC, response_id DESC, pos) AS rn FROM team_records) WHERE rn = 1
)"""

# Each driver's career from the current standings.
DRIVER_CAREERS_EXPECTED_SQL = f"""
WITH {CURRENT_STANDINGS_CTE}
SELECT driver_id, count(DISTINCT season) AS seasons, coalesce(sum(points), 0) AS total_points,
       sum(wins) AS total_wins, min(position) AS best_position,
       min(season) AS first_season, max(season) AS last_season
FROM current_standings GROUP BY driver_id
"""

# Each team's points per season and the change since its previous season present.
TEAM_TRENDS_EXPECTED_SQL = f"""
WITH {CURRENT_TEAM_STANDINGS_CTE}
SELECT team_id, season, points, position,
       points - lag(points) OVER (PARTITION BY team_id ORDER BY season) AS change
FROM current_team_standings
"""

# Circuits per country from the latest circuit records.
CIRCUITS_BY_COUNTRY_SQL = f"""
SELECT coalesce(trim({_get('competition.location.country')}), 'unknown') AS country,
       count(*) AS circuits, sum({_long('capacity')}) AS capacity,
       min({_long('first_grand_prix')}) AS earliest_first_grand_prix
FROM ({_latest_records('circuit_responses')})
GROUP BY 1
"""

# The ten drivers with the most points over all seasons.
TOP_DRIVERS_ALL_TIME_SQL = f"""
WITH {CURRENT_STANDINGS_CTE},
per_driver AS (
    SELECT driver_id, coalesce(sum(points), 0) AS points, sum(wins) AS wins
    FROM current_standings GROUP BY driver_id
)
SELECT CAST(row_number() OVER (ORDER BY points DESC, wins DESC NULLS LAST, driver_id) AS INTEGER) AS rank,
       driver_id, points, wins
FROM per_driver ORDER BY rank LIMIT 10
"""

# Current races by season and competition with season subtotals and a grand total.
RACES_ROLLUP_SQL = f"""
WITH {CURRENT_RACES_CTE}
SELECT CAST(CASE GROUPING(season, competition_id) WHEN 0 THEN 0 WHEN 1 THEN 1 ELSE 2 END AS INTEGER) AS level,
       season, competition_id, count(DISTINCT id) AS races
FROM current_races GROUP BY ROLLUP (season, competition_id)
"""

# Drivers by completed races in which they set the fastest lap, with the driver feed's name.
FASTEST_LAP_LEADERBOARD_SQL = f"""
WITH {CURRENT_RACES_CTE},
names AS (SELECT {_long('id')} AS id, {_get('name')} AS driver_name
          FROM ({_latest_records('driver_responses', '$.response[*].response[*]')}))
SELECT fastest_lap_driver_id AS driver_id, count(DISTINCT c.id) AS fastest_laps,
       count(DISTINCT season) AS seasons, max(n.driver_name) AS driver_name
FROM current_races c LEFT JOIN names n ON n.id = c.fastest_lap_driver_id
WHERE status = 'Completed' AND fastest_lap_driver_id IS NOT NULL
GROUP BY fastest_lap_driver_id
"""


def _trim(expr: str) -> str:
    return f"regexp_replace({expr}, '^\\s+|\\s+$', '', 'g')"


# Team points against the sum of its drivers' points, per season and team.
STANDINGS_TEAM_CONSISTENCY_SQL = f"""
WITH {CURRENT_STANDINGS_CTE}, {CURRENT_TEAM_STANDINGS_CTE},
drivers AS (SELECT season, team_id, sum(points) AS dp FROM current_standings
            WHERE team_id IS NOT NULL GROUP BY season, team_id)
SELECT t.season, t.team_id, t.points AS team_points, coalesce(d.dp, 0) AS driver_points,
       t.points - coalesce(d.dp, 0) AS difference
FROM current_team_standings t LEFT JOIN drivers d ON d.season IS NOT DISTINCT FROM t.season
     AND d.team_id IS NOT DISTINCT FROM t.team_id
"""

# Circuits by the decade of their first grand prix.
CIRCUIT_DEBUT_DECADES_SQL = f"""
SELECT CAST(floor({_long('first_grand_prix')} / 10) * 10 AS BIGINT) AS decade, count(*) AS circuits
FROM ({_latest_records('circuit_responses')}) GROUP BY 1
"""

# Drivers per nationality with titles and podiums.
DRIVER_NATIONALITY_SUMMARY_SQL = f"""
SELECT CASE WHEN n IS NULL OR n = '' THEN 'unknown' ELSE n END AS nationality,
       count(*) AS drivers, sum(wc) AS world_championships, sum(pod) AS podiums
FROM (SELECT lower({_trim(_get('nationality'))}) AS n, {_long('world_championships')} AS wc,
             {_long('podiums')} AS pod
      FROM ({_latest_records('driver_responses', '$.response[*].response[*]')}))
GROUP BY 1
"""

# Per race seen in the live polls: polls, furthest lap, first and last seen.
LIVE_RACES_LATEST_SQL = f"""
SELECT {_long('id')} AS race_id, count(DISTINCT response_id) AS polls,
       max({_long('laps.current')}) AS max_lap, min(fetched_at) AS first_seen, max(fetched_at) AS last_seen
FROM ({_records('race_responses')})
WHERE request = 'races?live=all' AND json_type(rec) <> 'NULL'
GROUP BY 1
"""

# Valid responses whose envelope results count disagrees with the records delivered.
RESULTS_COUNT_MISMATCH_SQL = f"""
WITH landed AS (SELECT DISTINCT feed, response_id, request, http_status, body
                FROM ({_all_feeds('response_id, request, http_status, body')})),
valid AS (SELECT feed, response_id, request,
                 CASE WHEN http_status = 200 AND json_valid(body) THEN body END AS doc
          FROM landed),
shaped AS (SELECT feed, response_id, request, doc FROM valid
           WHERE doc IS NOT NULL AND json_type(doc) = 'OBJECT' AND json_type(doc, '$.response') = 'ARRAY'),
counted AS (SELECT feed, response_id, request,
                   CAST({_num("json_extract_string(doc, '$.results')")} AS BIGINT) AS results,
                   CAST(json_array_length(doc, '$.response') AS BIGINT) AS elements
            FROM shaped)
SELECT * FROM counted WHERE results IS NOT NULL AND results <> elements
"""

# Each driver's stated position against their previous season present.
RANK_CHANGE_BY_SEASON_SQL = f"""
WITH {CURRENT_STANDINGS_CTE}
SELECT driver_id, season, position,
       lag(position) OVER (PARTITION BY driver_id ORDER BY season) AS previous_position,
       lag(position) OVER (PARTITION BY driver_id ORDER BY season) - position AS change
FROM current_standings
"""

# Changes of team between consecutive seasons a driver appears in (with a team).
DRIVER_TEAM_MOVES_SQL = f"""
WITH {CURRENT_STANDINGS_CTE},
seq AS (SELECT driver_id, season, team_id,
               lag(season) OVER (PARTITION BY driver_id ORDER BY season) AS from_season,
               lag(team_id) OVER (PARTITION BY driver_id ORDER BY season) AS from_team_id
        FROM current_standings WHERE team_id IS NOT NULL)
SELECT driver_id, from_season, season AS to_season, from_team_id, team_id AS to_team_id
FROM seq WHERE from_season IS NOT NULL AND from_team_id <> team_id
"""

# Competitions that no current race belongs to.
COMPETITIONS_WITHOUT_RACES_SQL = f"""
WITH {CURRENT_RACES_CTE}
SELECT {_long('id')} AS competition_id, {_get('name')} AS name
FROM ({_latest_records('competition_responses')})
WHERE {_long('id')} NOT IN (SELECT competition_id FROM current_races WHERE competition_id IS NOT NULL)
"""


def _typed(fields) -> str:
    cols = []
    for name, path, kind in fields:
        expr = _long(path) if kind == "bigint" else _num(_get(path)) if kind == "double" else _get(path)
        cols.append(f"{expr} AS {name}")
    return ", ".join(cols)


# Flat competitions: one row per element of each valid response (null elements give null rows).
FLATTEN_COMPETITIONS_SQL = f"""
SELECT {_typed([("id", "id", "bigint"), ("city", "location.city", "string"),
                ("country", "location.country", "string"), ("name", "name", "string")])}
FROM ({_records('competition_responses')})
"""

# Flat team standings.
FLATTEN_TEAM_RANKINGS_SQL = f"""
SELECT {_typed([("points", "points", "double"), ("position", "position", "bigint"), ("season", "season", "bigint"),
                ("team_id", "team.id", "bigint"), ("team_logo", "team.logo", "string"),
                ("team_name", "team.name", "string")])}
FROM ({_records('team_standing_responses')})
"""

# Each season's calendar from the current race states.
SEASON_CALENDAR_SQL = f"""
WITH {CURRENT_RACES_CTE},
starts AS (SELECT id, season, status,
                  timezone('UTC', try_strptime({_trim('date')}, '%Y-%m-%dT%H:%M:%S%z')) AS start
           FROM current_races)
SELECT season, count(DISTINCT id) AS races, min(start) AS first_race, max(start) AS last_race,
       count(*) FILTER (WHERE status = 'Completed') AS completed,
       count(*) FILTER (WHERE status = 'Cancelled') AS cancelled,
       count(*) FILTER (WHERE status = 'Scheduled') AS scheduled,
       count(*) FILTER (WHERE status = 'Live') AS live
FROM starts GROUP BY season
"""

_KM = (f"CASE WHEN regexp_full_match(lower({_trim(_get('distance'))}), '([0-9]+([.][0-9]+)?|[.][0-9]+)\\s*(km|m)') "
       f"THEN CAST(regexp_extract(lower({_trim(_get('distance'))}), '^([0-9]+([.][0-9]+)?|[.][0-9]+)', 1) AS DOUBLE) "
       f"/ CASE WHEN lower({_trim(_get('distance'))}) LIKE '%km' THEN 1 ELSE 1000 END END")

# Race distance in kilometres, totalled per season.
RACE_DISTANCE_KM_SQL = f"""
WITH latest AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY {_long('id')}
                 ORDER BY fetched_at DESC, response_id DESC, pos) AS rn
                 FROM ({_records('race_responses')}) WHERE json_type(rec) <> 'NULL' AND {_long('id')} IS NOT NULL)
  WHERE rn = 1),
km AS (SELECT {_long('id')} AS id, {_long('season')} AS season, {_KM} AS km FROM latest)
SELECT season, count(DISTINCT id) AS races, count(km) AS races_with_distance, sum(km) AS total_km,
       avg(km) AS average_km
FROM km GROUP BY season
"""

# Drivers per team and season with the team's most common name among them.
TEAM_ROSTER_SIZES_SQL = f"""
WITH {CURRENT_STANDINGS_CTE},
sizes AS (SELECT season, team_id, count(DISTINCT driver_id) AS drivers FROM current_standings
          WHERE team_id IS NOT NULL GROUP BY season, team_id),
names AS (SELECT season, team_id, team_name, row_number() OVER (PARTITION BY season, team_id
                 ORDER BY count(*) DESC, team_name) AS k
          FROM current_standings WHERE team_id IS NOT NULL AND team_name IS NOT NULL
          GROUP BY season, team_id, team_name)
SELECT s.season, s.team_id, s.drivers, n.team_name
FROM sizes s LEFT JOIN names n ON n.season IS NOT DISTINCT FROM s.season AND n.team_id = s.team_id AND n.k = 1
"""

# Seasons each team topped the team standings.
TEAM_TITLE_HISTORY_SQL = f"""
WITH {CURRENT_TEAM_STANDINGS_CTE},
named AS (SELECT c.*, {_get('team.name')} AS team_name
          FROM current_team_standings c JOIN (
            SELECT response_id AS rid, pos AS p, rec FROM ({_records('team_standing_responses')})) r
          ON r.rid = c.response_id AND r.p = c.pos),
best AS (SELECT *, max(points) OVER (PARTITION BY season) AS top FROM named)
SELECT team_id, arg_max(team_name, season) AS team_name, count(DISTINCT season) AS seasons,
       count(DISTINCT CASE WHEN points = top THEN season END) AS titles
FROM best GROUP BY team_id
"""

# Flat circuits.
FLATTEN_CIRCUITS_SQL = f"""
SELECT {_typed([("capacity", "capacity", "bigint"), ("competition_id", "competition.id", "bigint"),
                ("competition_location_city", "competition.location.city", "string"),
                ("competition_location_country", "competition.location.country", "string"),
                ("competition_name", "competition.name", "string"),
                ("first_grand_prix", "first_grand_prix", "bigint"), ("id", "id", "bigint"),
                ("image", "image", "string"), ("lap_record_driver", "lap_record.driver", "string"),
                ("lap_record_time", "lap_record.time", "string"), ("lap_record_year", "lap_record.year", "bigint"),
                ("laps", "laps", "bigint"), ("length", "length", "string"), ("name", "name", "string")])}
FROM ({_records('circuit_responses')})
"""

# Flat teams.
FLATTEN_TEAMS_SQL = f"""
SELECT {_typed([("base", "base", "string"), ("chassis", "chassis", "string"), ("director", "director", "string"),
                ("engine", "engine", "string"), ("fastest_laps", "fastest_laps", "bigint"),
                ("first_team_entry", "first_team_entry", "bigint"),
                ("highest_race_finish_number", "highest_race_finish.number", "bigint"),
                ("highest_race_finish_position", "highest_race_finish.position", "bigint"),
                ("id", "id", "bigint"), ("logo", "logo", "string"), ("name", "name", "string"),
                ("pole_positions", "pole_positions", "bigint"), ("president", "president", "string"),
                ("technical_manager", "technical_manager", "string"), ("tyres", "tyres", "string"),
                ("world_championships", "world_championships", "bigint")])}
FROM ({_records('team_responses')})
"""

# Flat drivers: records sit in the inner response arrays of each envelope element.
FLATTEN_DRIVERS_SQL = f"""
SELECT {_typed([("abbr", "abbr", "string"), ("birthdate", "birthdate", "string"),
                ("birthplace", "birthplace", "string"), ("country_code", "country.code", "string"),
                ("country_name", "country.name", "string"), ("grands_prix_entered", "grands_prix_entered", "bigint"),
                ("highest_grid_position", "highest_grid_position", "bigint"),
                ("highest_race_finish_number", "highest_race_finish.number", "bigint"),
                ("highest_race_finish_position", "highest_race_finish.position", "bigint"),
                ("id", "id", "bigint"), ("image", "image", "string"), ("name", "name", "string"),
                ("nationality", "nationality", "string"), ("number", "number", "bigint"),
                ("podiums", "podiums", "bigint"), ("world_championships", "world_championships", "bigint")])}
FROM (SELECT unnest(json_extract(body, '$.response[*].response[*]')) AS rec FROM ({_valid('driver_responses')}))
"""

# Flat races of all seasons (live polls included).
FLATTEN_RACES_SQL = f"""
SELECT {_typed([("circuit_id", "circuit.id", "bigint"), ("circuit_image", "circuit.image", "string"),
                ("circuit_name", "circuit.name", "string"), ("competition_id", "competition.id", "bigint"),
                ("city", "competition.location.city", "string"), ("country", "competition.location.country", "string"),
                ("competition_name", "competition.name", "string"), ("date", "date", "string"),
                ("distance", "distance", "string"), ("fastest_lap_driver_id", "fastest_lap.driver.id", "bigint"),
                ("fastest_lap_time", "fastest_lap.time", "string"), ("id", "id", "bigint"),
                ("current_lap", "laps.current", "bigint"), ("total_laps", "laps.total", "bigint"),
                ("season", "season", "bigint"), ("status", "status", "string"), ("timezone", "timezone", "string"),
                ("type", "type", "string"), ("weather", "weather", "string")])}
FROM ({_records('race_responses')})
"""

# Flat driver standings of all seasons.
FLATTEN_DRIVER_RANKINGS_SQL = f"""
SELECT {_typed([("behind", "behind", "double"), ("driver_abbr", "driver.abbr", "string"),
                ("driver_id", "driver.id", "bigint"), ("driver_image", "driver.image", "string"),
                ("driver_name", "driver.name", "string"), ("driver_number", "driver.number", "bigint"),
                ("points", "points", "double"), ("position", "position", "bigint"), ("season", "season", "bigint"),
                ("team_id", "team.id", "bigint"), ("team_logo", "team.logo", "string"),
                ("team_name", "team.name", "string"), ("wins", "wins", "bigint")])}
FROM ({_records('driver_standing_responses')})
"""
