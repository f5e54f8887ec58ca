"""Batch jobs. Each writes its output to a directory and reports a run summary."""
