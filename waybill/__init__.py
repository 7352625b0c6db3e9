"""Batch and streaming shipment event analytics on PySpark."""

__version__ = "0.1.0"
