"""Serving layer for the marts: date-range queries, request logs, SQL reports and health checks."""
