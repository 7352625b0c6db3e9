"""Scheduled runs, audits, deliveries and table maintenance."""
