"""Batch jobs that write to topics and tables, plus the end-to-end pipeline job."""
