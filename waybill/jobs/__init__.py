"""Batch jobs that write data: rebuilds, merges, exports, the daily run and recovery drills."""
