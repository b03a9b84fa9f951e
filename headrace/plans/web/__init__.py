"""Web pages: fetching, HTML table extraction and change detection between scrapes."""
