"""Batch jobs that write tables. Each job publishes all of its tables atomically."""
