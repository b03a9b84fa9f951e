"""Jobs that run SQL statements on remote accounts and import customers from the returned row sets."""
