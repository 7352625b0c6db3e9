"""Approximate metrics computed from sketches."""
