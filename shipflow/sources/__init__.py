"""Readers for order sheets, lookups and tracking replies."""
