"""Spreadsheet ingestion: extract cells, stacked tables and typed tables from workbooks."""
