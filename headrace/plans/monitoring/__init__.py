"""Monitoring jobs for task runs and event logs."""
