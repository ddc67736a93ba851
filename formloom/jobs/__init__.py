"""Batch jobs that read releases and write their results to storage."""
