"""Jobs that transform league standings JSON responses into typed tables, dashboards and trends."""
