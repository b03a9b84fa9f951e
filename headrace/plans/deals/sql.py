"""DuckDB SQL reference queries that compute the expected output of the deal jobs from the input tables."""

_NOW = "TIMESTAMP '2024-03-31 12:00:00'"

_LATEST_RAW = """
    SELECT * FROM opps_rawdata WHERE opp_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY opp_id ORDER BY load_id DESC, raw_id DESC) = 1
"""

_CHANGED_NULL_UNSAFE = """(t.opp_stage <> s.opp_stage OR t.opp_amount <> s.opp_amount
    OR t.prob <> s.prob OR t.close_date <> s.close_date)"""

_LITERAL_MATCH = f"t.opp_id = s.opp_id AND {_CHANGED_NULL_UNSAFE}"

_CHANGED_NULL_SAFE = """(t.opp_stage IS DISTINCT FROM s.opp_stage OR t.opp_amount IS DISTINCT FROM s.opp_amount
    OR t.prob IS DISTINCT FROM s.prob OR t.close_date IS DISTINCT FROM s.close_date)"""

# Selects target row t, with updates applied from the matching source row s if there is one.
_UPDATE_SELECT_LIST = f"""t.opp_id, t.company_name, if(s.raw_id IS NULL, t.close_date, s.close_date) AS close_date,
    if(s.raw_id IS NULL, t.opp_stage, s.opp_stage) AS opp_stage, t.opp_name,
    if(s.raw_id IS NULL, t.opp_desc, s.opp_desc) AS opp_desc,
    if(s.raw_id IS NULL, t.opp_amount, s.opp_amount) AS opp_amount, if(s.raw_id IS NULL, t.prob, s.prob) AS prob,
    if(s.raw_id IS NULL, t.last_updated, {_NOW}) AS last_updated,
    if(s.raw_id IS NULL, t.last_updated_by, 'TASK Update:update_opp_task ') AS last_updated_by"""

_INSERT_SELECT_LIST = (
    f"s.* EXCLUDE (raw_id, load_id, loaded_at), {_NOW}, 'TASK Insert:update_opp_task '"
)


def _build_keyed_merge_sql(change_predicate: str) -> str:
    return f"""
        SELECT {_UPDATE_SELECT_LIST} FROM opportunity t LEFT JOIN ({_LATEST_RAW}) s ON t.opp_id = s.opp_id AND ({change_predicate})
        UNION ALL
        SELECT {_INSERT_SELECT_LIST} FROM ({_LATEST_RAW}) s ANTI JOIN opportunity t ON t.opp_id = s.opp_id
    """


KEYED_MERGE = _build_keyed_merge_sql(_CHANGED_NULL_SAFE)

MERGE_TRACKING_DESCRIPTIONS = _build_keyed_merge_sql(
    f"{_CHANGED_NULL_SAFE} OR t.opp_desc IS DISTINCT FROM s.opp_desc"
)

LITERAL_MERGE = f"""
    WITH targets AS MATERIALIZED (SELECT *, row_number() OVER () AS row_id FROM opportunity)
    SELECT {_UPDATE_SELECT_LIST} FROM targets t LEFT JOIN opps_rawdata s ON {_LITERAL_MATCH}
    QUALIFY row_number() OVER (PARTITION BY row_id ORDER BY s.load_id DESC, s.raw_id DESC) = 1
    UNION ALL
    SELECT {_INSERT_SELECT_LIST} FROM opps_rawdata s WHERE NOT EXISTS (SELECT 1 FROM opportunity t WHERE {_LITERAL_MATCH})
"""

MERGE_PREVIEW = f"""
    WITH sides AS (
        SELECT opp_id, true AS target, (SELECT count(*) FROM opps_rawdata s WHERE {_LITERAL_MATCH}) AS matches
        FROM opportunity t
        UNION ALL
        SELECT opp_id, false, (SELECT count(*) FROM opportunity t WHERE {_LITERAL_MATCH}) FROM opps_rawdata s)
    SELECT opp_id, count(*) FILTER (target) AS target_rows, count(*) FILTER (NOT target) AS source_rows,
        count(*) FILTER (target AND matches = 0) AS kept_rows,
        count(*) FILTER (target AND matches > 0) AS updated_rows,
        count(*) FILTER (target AND matches > 1) AS ambiguous_rows,
        count(*) FILTER (NOT target AND matches = 0) AS inserted_rows
    FROM sides
    GROUP BY opp_id
"""

REPAIRED_DEALS = """
    SELECT *, count(*) OVER (PARTITION BY opp_id) AS copies
    FROM opportunity
    WHERE opp_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY opp_id ORDER BY last_updated DESC, company_name DESC,
        close_date DESC, opp_stage DESC, opp_name DESC, opp_desc DESC, opp_amount DESC, prob DESC,
        last_updated_by DESC) = 1
"""

CHANGE_HISTORY = """
    WITH openers AS (
        SELECT *, to_json((opp_stage, opp_amount::VARCHAR, prob, close_date)) AS state
        FROM opps_rawdata WHERE opp_id IS NOT NULL
        QUALIFY state IS DISTINCT FROM lag(state) OVER (PARTITION BY opp_id ORDER BY load_id, raw_id))
    SELECT opp_id, row_number() OVER deal AS version_no, raw_id, opp_stage, opp_amount, prob, close_date,
        loaded_at AS valid_from, lead(loaded_at) OVER deal AS valid_to
    FROM openers
    WINDOW deal AS (PARTITION BY opp_id ORDER BY load_id, raw_id)
"""

WEIGHTED_FORECAST = f"""
    SELECT date_trunc('month', close_date)::DATE AS close_month, opp_stage, count(*) AS deal_count,
        sum(opp_amount) AS total_amount, (sum(opp_amount * prob) * 0.01)::DECIMAL(38, 2) AS weighted_amount
    FROM ({_LATEST_RAW})
    GROUP BY ALL
"""

ALL_DEALS = "SELECT * FROM opportunity"

DEAL_COUNT = "SELECT count(*) AS deals FROM opportunity"

DEAL_AMOUNTS = "SELECT opp_id, company_name AS customer, opp_amount AS amount, 'USD' AS currency FROM opportunity"

LOW_PROBABILITY_DEALS = "SELECT * FROM opportunity WHERE prob < 25"

DEALS_BY_STAGE_AND_SIZE = (
    "SELECT opp_stage, opp_amount, opp_id FROM opportunity ORDER BY 1, 2 DESC, 3"
)

DEALS_PER_MONTH = """
    SELECT date_trunc('month', close_date)::DATE AS close_month, count(*) AS deals FROM opportunity GROUP BY ALL
"""

DEALS_PER_PROBABILITY_BUCKET = """
    SELECT (floor(prob / 10) * 10)::INTEGER AS from_percent, sum(opp_amount) AS total_amount
    FROM opportunity GROUP BY ALL
"""

FOLLOW_UP_DATES = "SELECT opp_id, close_date, (close_date - INTERVAL 1 MONTH)::DATE AS follow_up FROM opportunity"

EXPECTED_AMOUNTS = """
    SELECT opp_id, (opp_amount * prob * 0.01)::DECIMAL(38, 2) AS expected,
        (opp_amount * (100 - prob) * 0.01)::DECIMAL(38, 2) AS at_risk
    FROM opportunity
"""

DEALS_FOR_SPREADSHEETS = """
    SELECT opp_id::VARCHAR AS opp_id, close_date::VARCHAR AS close_date, opp_amount::DOUBLE AS opp_amount,
        prob::INTEGER AS prob
    FROM opportunity
"""

CHANGE_DETECTION_COMPARISON = f"""
    SELECT opp_id, {_CHANGED_NULL_UNSAFE} AS literal_test, {_CHANGED_NULL_SAFE} AS keyed_test
    FROM opportunity t JOIN ({_LATEST_RAW}) s USING (opp_id)
"""

MERGE_ACTIONS = f"""
    SELECT opp_id, CASE WHEN s.raw_id IS NULL THEN 'keep' WHEN t.opp_id IS NULL THEN 'insert'
        WHEN {_CHANGED_NULL_SAFE} THEN 'update' ELSE 'keep' END AS action
    FROM opportunity t FULL JOIN ({_LATEST_RAW}) s USING (opp_id)
"""

STAGE_TOTALS = "SELECT opp_stage, count(*) AS deals, sum(opp_amount) AS total_amount FROM opportunity GROUP BY ALL"

WON_DEALS = """
    SELECT opp_id AS booking_id, company_name AS customer, close_date AS booked_on,
        opp_amount::DECIMAL(38, 2) AS revenue
    FROM opportunity WHERE opp_stage = 'Won'
"""

AMOUNT_LEDGER = """
    SELECT opp_id AS deal, opp_amount AS amount, last_updated AS noted_at, last_updated_by AS noted_by
    FROM opportunity
    UNION ALL SELECT opp_id, opp_amount, loaded_at, NULL FROM opps_rawdata
"""

RAW_DEALS = "SELECT * EXCLUDE (raw_id, load_id, loaded_at) FROM opps_rawdata"

COMPANY_TOTALS = (
    "SELECT company_name, sum(opp_amount) AS total_amount FROM opportunity GROUP BY ALL"
)
