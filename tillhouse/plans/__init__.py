"""The jobs that move transactions through staging, bronze, silver and gold."""
