"""DuckDB SQL queries that compute the expected output of the standings jobs from the input tables."""


def _text(path: str) -> str:
    return (
        f"CASE WHEN json_type(data, '$.{path}') = 'VARCHAR' THEN data->>'$.{path}' END"
    )


def _parse_number_sql(path: str, data_type: str = "BIGINT") -> str:
    numeric_expr = rf"regexp_extract(data->>'$.{path}', '^[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?$')"
    return f"TRY_CAST(TRY_CAST({numeric_expr} AS DECIMAL(38, 0)) AS {data_type})"


_TEAM_COLUMNS = (
    "league, conference, division, team, team_abbv, gp, w, l, ot, pts, pts_pct, rank"
)

_DATED_RESPONSES = """
    SELECT *, TRY_CAST(regexp_extract(url, '/standings/([0-9]{4}-[0-9]{2}-[0-9]{2})$', 1) AS DATE) AS as_of
    FROM web_replies WHERE http_status = 200 AND as_of IS NOT NULL
"""

_LATEST_RESPONSES = f"""
    SELECT * FROM ({_DATED_RESPONSES})
    QUALIFY row_number() OVER (PARTITION BY site, as_of ORDER BY fetched_at DESC, reply_id DESC) = 1
"""


def _build_teams_sql(responses_query: str) -> str:
    return f"""
        SELECT *, 'NHL' AS league, {_text("conferenceName")} AS conference, {_text("divisionName")} AS division,
            {_text("teamName.default")} AS team, {_text("teamAbbrev.default")} AS team_abbv,
            {_parse_number_sql("gamesPlayed")} AS gp, {_parse_number_sql("wins")} AS w, {_parse_number_sql("losses")} AS l,
            {_parse_number_sql("otLosses")} AS ot, {_parse_number_sql("points")} AS pts,
            {_parse_number_sql("pointPctg", "DECIMAL(38, 0)")} AS pts_pct, {_parse_number_sql("leagueSequence")} AS rank
        FROM (
            SELECT * EXCLUDE (elements), (generate_subscripts(elements, 1) - 1)::INTEGER AS entry_no,
                coalesce(unnest(elements)::VARCHAR, 'null') AS data
            FROM (SELECT * EXCLUDE (reply_body),
                      json_extract(if(json_valid(reply_body), reply_body, NULL), '$.standings[*]') AS elements
                  FROM ({responses_query})))
    """


ALL_TEAM_ROWS = f"SELECT reply_id, entry_no, site, as_of, {_TEAM_COLUMNS}, data FROM ({_build_teams_sql(_DATED_RESPONSES)})"

STANDINGS_ON_REPORT_DATES = f"""
    SELECT site, as_of, entry_no, {_TEAM_COLUMNS} FROM ({_build_teams_sql(_LATEST_RESPONSES)})
    WHERE as_of IN ('2024-01-15', '2024-03-15', DATE '2024-03-31' - INTERVAL 1 MONTH)
"""

STANDINGS_TODAY = f"SELECT site, entry_no, {_TEAM_COLUMNS}, data FROM ({_build_teams_sql(_LATEST_RESPONSES)}) WHERE as_of = '2024-03-31'"

STANDINGS_FUNCTION_TODAY = f"SELECT site, {_TEAM_COLUMNS} FROM ({STANDINGS_TODAY})"

DASHBOARD_FEED = f"""
    WITH today AS ({STANDINGS_TODAY})
    SELECT site, scope, entry_no, scope_name, conference, division, team, team_abbv, gp, w, l, ot, pts, pts_pct
    FROM (
        SELECT *, 'league' AS scope, 'NHL' AS scope_name FROM today
        UNION ALL SELECT *, 'conference', conference FROM today WHERE conference IN ('Eastern', 'Western')
        UNION ALL SELECT *, 'division', division FROM today
            WHERE division IN ('Metropolitan', 'Atlantic', 'Central', 'Pacific'))
"""

MONTH_CHANGE = f"""
    WITH teams AS (
        SELECT * FROM ({_build_teams_sql(_LATEST_RESPONSES)})
        QUALIFY row_number() OVER (PARTITION BY site, as_of, team_abbv ORDER BY entry_no) = 1)
    SELECT a.site, a.as_of, a.team_abbv, b.as_of AS earlier_date, a.gp - b.gp AS games_added,
        a.pts - b.pts AS points_added, b.rank - a.rank AS places_gained
    FROM teams a JOIN teams b
        ON a.site = b.site AND a.team_abbv = b.team_abbv AND b.as_of = a.as_of - INTERVAL 1 MONTH
"""

CURRENT_STANDINGS = f"""
    SELECT site, team_abbv, as_of, reply_id, team, gp, w, l, ot, pts, rank FROM ({_build_teams_sql(_DATED_RESPONSES)})
    WHERE team_abbv IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY site, team_abbv ORDER BY as_of DESC, fetched_at DESC, reply_id DESC, entry_no) = 1
"""

RESPONSE_AUDIT = f"""
    WITH checked AS (
        SELECT reply_id, reply_body, if(json_valid(reply_body), reply_body, NULL) AS document,
            CASE WHEN http_status IS DISTINCT FROM 200 THEN 'failed'
                WHEN document IS NULL THEN 'invalid_json'
                WHEN json_type(document, '$.standings') IS DISTINCT FROM 'ARRAY' THEN 'no_array'
                WHEN json_array_length(document, '$.standings') = 0 THEN 'empty'
                ELSE 'ok' END AS outcome
        FROM web_replies WHERE contains(url, '/standings/')),
    teams AS ({_build_teams_sql("SELECT reply_id, reply_body FROM checked WHERE outcome = 'ok'")})
    SELECT reply_id, outcome, count(entry_no)::INTEGER AS entries,
        (count(entry_no) - count(conference || division || team || team_abbv
            || gp || w || l || ot || pts || pts_pct || rank))::INTEGER AS incomplete_entries,
        (count(team_abbv) - count(DISTINCT team_abbv))::INTEGER AS repeated_teams
    FROM checked LEFT JOIN teams USING (reply_id)
    GROUP BY reply_id, outcome
"""

SEASON_HISTORY = f"""
    WITH requests AS (
        SELECT site, unnest(generate_series(DATE '2023-10-01', DATE '2024-03-31', INTERVAL 1 DAY))::DATE AS as_of
        FROM (SELECT DISTINCT site FROM web_replies WHERE contains(url, '/standings/'))),
    latest AS (
        SELECT url, reply_id FROM web_replies
        QUALIFY row_number() OVER (PARTITION BY url ORDER BY fetched_at DESC, reply_id DESC) = 1)
    SELECT site, as_of, coalesce(entry_no, -1) AS entry_no, coalesce(outcome, 'failed') AS outcome, {_TEAM_COLUMNS}
    FROM requests LEFT JOIN latest ON url = 'https://' || site || '/v1/standings/' || as_of
        LEFT JOIN ({RESPONSE_AUDIT}) USING (reply_id)
        LEFT JOIN (SELECT * EXCLUDE (site, as_of) FROM ({ALL_TEAM_ROWS})) USING (reply_id)
"""

STANDINGS_REQUESTS = """
    SELECT DISTINCT site, 'https://' || site || '/v1/standings/2024-03-31' AS url FROM web_replies
    WHERE contains(web_replies.url, '/standings/')
"""

WINS_CHART = f"""
    SELECT site, scope, scope_name, team_abbv, sum(w)::BIGINT AS wins FROM ({DASHBOARD_FEED}) GROUP BY ALL
"""

STANDINGS_KEYS = f"""
    SELECT element_key, count(*) AS elements
    FROM (SELECT unnest(json_keys(data)) AS element_key FROM ({ALL_TEAM_ROWS})) GROUP BY ALL
"""
