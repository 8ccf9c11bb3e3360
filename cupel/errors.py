"""Exceptions that callers can handle."""


class MissingColumnError(ValueError):
    """The input has no column that maps to a required order field."""


class UnavailableFormatError(ValueError):
    """The requested table format is not installed in this Spark session."""


class OverlappingPathsError(ValueError):
    """A job's output path overlaps one of its inputs or another output."""


class ForeignTableError(ValueError):
    """The target directory contains another job's table, which appending would corrupt."""
