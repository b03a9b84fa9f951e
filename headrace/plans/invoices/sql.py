"""DuckDB SQL queries that compute the expected output of the invoice jobs from the input tables."""


def _parse_money_sql(text_expr: str) -> str:
    numeric_expr = rf"regexp_extract(replace({text_expr}, ',', ''), '^\s*(-?[0-9]+(\.[0-9]+)?)\s*$', 1)"
    return f"TRY_CAST({numeric_expr} AS DECIMAL(10, 2))"


def _parse_amount_sql(text_expr: str) -> str:
    return _parse_money_sql(f"ltrim({text_expr}, '$')")


_BALANCE = r"regexp_extract(parsed_text, '\$[^A-Z]+')"

_INVOICES = rf"""
    SELECT text_id, parsed_text, TRY_CAST(number[3:] AS BIGINT) AS invoice_number,
        {_parse_money_sql(f"{_BALANCE}[2:]")} AS balance_due,
        substr(nullif(regexp_extract(parsed_text, '[0-9]+\n[^\n]+'), ''), length(number)) AS invoice_from,
        CASE WHEN regexp_full_match(day, '[A-Za-z]{{3}} [0-9]{{1,2}}, [0-9]{{4}}')
            THEN try_strptime(day, '%b %d, %Y')::DATE END AS invoice_date
    FROM (SELECT *, nullif(regexp_extract(parsed_text, '# [0-9]+'), '') AS number,
              regexp_extract(parsed_text, 'To:\n([^\n]+)', 1) AS day
          FROM invoice_texts)
"""

INVOICE_HEADERS = f"SELECT * EXCLUDE (parsed_text) FROM ({_INVOICES})"

LINE_ITEMS = rf"""
    WITH split AS (SELECT *, string_split(parsed_text, chr(10)) AS lines FROM ({_INVOICES})),
    headed AS (SELECT *, list_position([ends_with(l, 'Amount') FOR l IN lines], true) AS heading FROM split),
    numbered AS (SELECT *, unnest([1, 2, 3]) AS line_no FROM headed WHERE heading + 3 <= len(lines)),
    items AS (SELECT *, lines[heading + line_no] AS line, regexp_extract_all(line, '\$[^ ]+') AS prices
              FROM numbered)
    SELECT text_id, line_no, invoice_number, balance_due, invoice_from, invoice_date,
        TRY_CAST(regexp_extract(line, ' ([0-9]+) \$', 1) AS BIGINT) AS item_quantity,
        {_parse_amount_sql("prices[1]")} AS item_unit_cost,
        regexp_replace(line, ' [0-9]+ \$.*', '') AS item_name,
        {_parse_amount_sql("prices[2]")} AS item_total_cost
    FROM items
"""

ALL_LINE_ITEMS = rf"""
    WITH split AS (SELECT text_id, regexp_split_to_array(parsed_text, '\r?\n') AS lines FROM invoice_texts),
    parts AS (
        SELECT text_id, generate_subscripts(lines, 1) AS place,
            regexp_extract(unnest(lines), '^(.+) ([0-9]+) \$([^ ]+) \$([^ ]+)$', ['a', 'b', 'c', 'd']) AS part
        FROM split)
    SELECT text_id, (row_number() OVER (PARTITION BY text_id ORDER BY place))::INTEGER AS item_no,
        TRY_CAST(part.b AS BIGINT) AS item_quantity, {_parse_amount_sql("part.c")} AS item_unit_cost,
        part.a AS item_name, {_parse_amount_sql("part.d")} AS item_total_cost
    FROM parts
    WHERE part.a <> ''
"""

ITEM_QUANTITIES = f"""
    SELECT item_name, sum(item_quantity)::BIGINT AS quantity FROM ({LINE_ITEMS})
    GROUP BY ALL ORDER BY quantity DESC NULLS LAST
"""

TOP_ITEM_SPEND = f"""
    SELECT item_name, sum(item_total_cost) AS spend FROM ({LINE_ITEMS})
    GROUP BY ALL ORDER BY spend DESC NULLS LAST, item_name LIMIT 10
"""

MONTHLY_SPEND = f"""
    SELECT date_trunc('month', invoice_date)::DATE AS month, sum(item_total_cost) AS spend
    FROM ({LINE_ITEMS}) GROUP BY ALL
"""

BALANCE_VALIDATION_RESULTS = f"""
    SELECT text_id, balance_due, count(item_no) AS item_count, sum(item_total_cost) AS items_total,
        CASE WHEN balance_due IS NULL
                OR bool_or(item_quantity IS NULL OR item_unit_cost IS NULL OR item_total_cost IS NULL)
                THEN 'unparsed'
            WHEN bool_or(item_quantity * item_unit_cost <> item_total_cost) THEN 'line_error'
            WHEN items_total <> balance_due THEN 'total_mismatch'
            ELSE 'ok' END AS verdict
    FROM (SELECT text_id, {_parse_amount_sql(_BALANCE)} AS balance_due FROM invoice_texts)
    LEFT JOIN ({ALL_LINE_ITEMS}) USING (text_id)
    GROUP BY text_id, balance_due
"""

DUPLICATE_INVOICES = f"""
    SELECT invoice_from, invoice_number, count(*) AS copies, count(DISTINCT parsed_text) AS distinct_texts,
        min(text_id) AS first_text_id, sum(balance_due) FILTER (copy > 1) AS excess_balance
    FROM (SELECT *, row_number() OVER (PARTITION BY invoice_from, invoice_number ORDER BY text_id) AS copy
          FROM ({_INVOICES}))
    WHERE invoice_from IS NOT NULL AND invoice_number IS NOT NULL
    GROUP BY ALL HAVING copies > 1
"""

TEXT_LINES = """
    SELECT text_id, generate_subscripts(lines, 1)::INTEGER AS line_no, unnest(lines) AS line
    FROM (SELECT text_id, string_split(parsed_text, chr(10)) AS lines FROM invoice_texts)
"""

TEXT_OUTLINES = """
    SELECT text_id, lines[1] AS title, len(lines)::INTEGER AS line_count
    FROM (SELECT text_id, string_split(parsed_text, chr(10)) AS lines FROM invoice_texts)
"""

TEXT_BODIES = r"""
    SELECT text_id, regexp_replace(parsed_text, '^[^\n]*\n?', '') AS body, length(parsed_text)::INTEGER AS characters
    FROM invoice_texts
"""

PRINTED_AMOUNTS = r"""
    SELECT text_id, amounts[1] AS first_amount, amounts[2] AS second_amount
    FROM (SELECT text_id, regexp_extract_all(parsed_text, '\$-?[0-9]([,.]*[0-9])*') AS amounts FROM invoice_texts)
"""

FIRST_AMOUNTS = f"""
    SELECT text_id, {_parse_amount_sql("first_amount")} AS amount,
        TRY_CAST(replace(first_amount[2:], ',', '') AS DECIMAL(18, 0))::BIGINT AS whole_dollars
    FROM ({PRINTED_AMOUNTS})
"""

NUMBER_LABELS = r"""
    SELECT text_id, regexp_extract_all(parsed_text, '(?m)#[# ]*(.*?)[ \r]*$', 1)[1] AS number_label
    FROM invoice_texts
"""

TEXTS_WITHOUT_PRICES = r"""
    SELECT text_id, regexp_replace(parsed_text, '\$-?[0-9]([,.]*[0-9])*', '<amount>', 'g') AS text FROM invoice_texts
"""

LARGE_SENDERS = f"""
    SELECT invoice_from, count(*) AS invoices, sum(balance_due) AS billed FROM ({INVOICE_HEADERS})
    GROUP BY invoice_from QUALIFY billed > avg(billed) OVER ()
"""
