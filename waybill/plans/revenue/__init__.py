"""Shipment revenue reporting and price comparisons against tariffs."""
