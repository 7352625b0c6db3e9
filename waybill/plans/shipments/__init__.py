"""Shipment-level state, backlog and transit times."""
