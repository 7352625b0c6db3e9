"""Streaming job runs on the saved topic: end to end, per table, and with stops and failures."""
