"""DuckDB reference queries that compute the web jobs' expected output from the input tables."""

FETCHED_URLS = """
    SELECT url, http_status, reply_body,
        CASE WHEN http_status IS NULL THEN 'no_answer' WHEN http_status <> 200 THEN 'http_' || http_status END
            AS error
    FROM web_replies
    QUALIFY row_number() OVER (PARTITION BY url ORDER BY fetched_at DESC, reply_id DESC) = 1
"""
