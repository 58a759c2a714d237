"""Warehouse reports, implemented as DataFrame transformations."""
