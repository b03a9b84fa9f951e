"""DuckDB reference queries that compute the file jobs' expected results from the input tables."""


def _manifest(stage_folder: str, name_substring: str) -> str:
    return f"""
        SELECT '{stage_folder}/' || file_name AS staged_path, file_id,
            octet_length(file_bytes) AS byte_count, md5(file_bytes) AS content_md5
        FROM sftp_files
        WHERE remote_dir = '/' AND contains(file_name, '{name_substring}')
        QUALIFY row_number() OVER (PARTITION BY file_name ORDER BY file_id DESC) = 1
    """


FETCH_MANIFEST = _manifest("sftpdir", "opp")

WORKBOOK_MANIFEST = _manifest("xls", "xls")

CSV_LISTING = """
    SELECT remote_dir || if(ends_with(remote_dir, '/'), '', '/') || file_name AS name, size_bytes,
        strftime(modified_at, '%a, %-d %b %Y %H:%M:%S GMT') AS last_modified
    FROM sftp_files
    WHERE regexp_full_match(name, '.*csv.*')
    QUALIFY row_number() OVER (PARTITION BY name ORDER BY file_id DESC) = 1
"""

INVOICE_DIRECTORY = """
    SELECT relative_path, 'https://files.example/invoices/' || relative_path AS file_url,
        string_split(relative_path, '/')[-1] AS file_name, size_bytes,
        try_strptime(last_modified[6:], '%-d %b %Y %H:%M:%S GMT') AS modified_at
    FROM invoice_files
"""

RECENT_FILES = f"""
    SELECT relative_path AS name, size_bytes, modified_at,
        row_number() OVER (ORDER BY modified_at DESC NULLS LAST, relative_path) AS list_no
    FROM ({INVOICE_DIRECTORY})
    ORDER BY list_no
"""

PATTERN_CHECK = """
    SELECT DISTINCT file_name, file_name LIKE 'opp%csv' AS whole_match FROM sftp_files
    WHERE file_name LIKE '%opp%csv%'
"""

REMOTE_FILE_URLS = """
    SELECT DISTINCT file_id, 'sftp://files.example' || rtrim(remote_dir, '/') || '/' || file_name AS file_url
    FROM sftp_files
"""

INVOICE_ARRIVAL_HOURS = f"""
    SELECT hour(modified_at)::INTEGER AS hour_of_day, count(*) AS files FROM ({INVOICE_DIRECTORY}) GROUP BY ALL
"""

INVOICE_FOLDER_DATES = f"""
    SELECT relative_path,
        try_strptime(string_split(relative_path, '/')[-2], ['%Y-%m-%d', '%d-%b-%Y'])::DATE AS filed_under,
        modified_at::DATE AS written_on
    FROM ({INVOICE_DIRECTORY})
"""
