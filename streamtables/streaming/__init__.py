"""Structured Streaming forms of the jobs: restartable reads, paced batches,
exactly-once file output and readable operator state."""
