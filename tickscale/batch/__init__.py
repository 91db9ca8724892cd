"""Idempotent batch jobs that write their outputs to storage."""
