"""DuckDB SQL queries that compute the expected output of the remote-account jobs from the input tables."""

_VALIDATED_RESPONSES = """
    SELECT *, if(http_status = 200 AND json_valid(reply_body), reply_body, NULL) AS document,
        if(json_type(document, '$.data') = 'ARRAY', json_array_length(document, '$.data')::BIGINT, NULL)
            AS rows_received,
        CASE WHEN http_status IS DISTINCT FROM 200 THEN 'failed'
            WHEN rows_received IS NULL THEN 'malformed'
            WHEN json_extract(document, '$.numRows')::VARCHAR = rows_received::VARCHAR THEN 'complete'
            ELSE 'partial' END AS outcome,
        if(outcome = 'complete', json_extract(document, '$.data')::VARCHAR, NULL) AS data
    FROM remote_replies
"""

STATEMENT_RESULTS = f"""
    SELECT statement_id, account_name, upper(wh_name) AS wh_name, upper(role_name) AS role_name,
        json_object('statement', sql_text, 'timeout', 60, 'warehouse', upper(wh_name),
            'role', upper(role_name))::VARCHAR AS request_body,
        outcome, rows_received, data
    FROM ({_VALIDATED_RESPONSES})
"""

_ELEMENTS = f"""
    SELECT statement_id, (generate_subscripts(elements, 1) - 1)::INTEGER AS row_no,
        unnest([if(json_type(e) = 'ARRAY', json_extract_string(e, '$[*]'), NULL) FOR e IN elements]) AS cells
    FROM (SELECT statement_id, json_extract(data, '$[*]') AS elements FROM ({_VALIDATED_RESPONSES}))
"""

ROWSET_CELLS = f"""
    SELECT statement_id, row_no, (generate_subscripts(cells, 1) - 1)::INTEGER AS cell_no,
        unnest(cells) AS cell_text
    FROM ({_ELEMENTS})
"""


def _build_customers_sql(scale: int) -> str:
    number_pattern = r"'^[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?$'"
    return f"""
        SELECT statement_id, row_no,
            TRY_CAST(TRY_CAST(regexp_extract(cells[1], {number_pattern}) AS DECIMAL(38, 0)) AS BIGINT) AS c_custkey,
            cells[2] AS c_name, cells[3] AS c_address, cells[4] AS c_nationkey, cells[5] AS c_phone,
            TRY_CAST(regexp_extract(cells[6], {number_pattern}) AS DECIMAL(38, {scale})) AS c_acctbal,
            cells[7] AS c_mktsegment, cells[8] AS c_comment
        FROM ({_ELEMENTS})
    """


CUSTOMERS = _build_customers_sql(0)

CUSTOMERS_WITH_CENTS = _build_customers_sql(2)

CUSTOMER_SNAPSHOT = f"""
    SELECT account_name, c.* EXCLUDE (statement_id, row_no), statement_id,
        count(*) OVER (PARTITION BY account_name, c_custkey) AS sightings
    FROM ({CUSTOMERS}) c JOIN remote_replies USING (statement_id)
    WHERE c_custkey IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY account_name, c_custkey ORDER BY sent_at DESC, statement_id DESC, row_no DESC) = 1
"""

ACCOUNT_OUTCOMES = f"SELECT account_name, outcome, count(*) AS statements FROM ({_VALIDATED_RESPONSES}) GROUP BY ALL"

ROWSET_WIDTHS = (
    f"SELECT statement_id, row_no, len(cells)::INTEGER AS cell_count FROM ({_ELEMENTS})"
)

BALANCE_CELLS = f"SELECT statement_id, row_no, cells[6] AS cell_text FROM ({_ELEMENTS})"
