"""Cupel transforms raw order uploads into a cleaned silver table and a per-customer gold table."""

__version__ = "0.1.0"
