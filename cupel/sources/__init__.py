"""Readers for raw files, uploads and stored tables."""
