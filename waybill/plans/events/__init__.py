"""Decoding, encoding, filtering, pricing and publishing individual events."""
