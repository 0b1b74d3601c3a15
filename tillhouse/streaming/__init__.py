"""Structured Streaming versions of the jobs, writing to the same tables as the batch run."""
