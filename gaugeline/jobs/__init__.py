"""Batch jobs that write to or inspect the data lake."""
