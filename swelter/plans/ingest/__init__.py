"""Batch jobs that ingest raw sensor payloads into the fact table."""
