"""Batch jobs that wire together sources, operators and sinks and report their results."""
