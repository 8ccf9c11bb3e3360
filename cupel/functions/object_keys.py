"""Classify and decode object storage keys without reading object contents."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, regexp_replace, url_decode, when

# Supported file extensions and the key prefix for uploads.
DATA_FORMATS = ("csv", "json", "parquet")
RAW_PREFIX = "raw/"


def key_format(key: Column, formats: Sequence[str] = DATA_FORMATS) -> Column:
    """Infer the format from the key's extension (case-insensitive); null if not in ``formats``."""
    return coalesce(*(when(key.rlike(rf"\.(?i:{fmt})\z"), fmt) for fmt in formats))


def is_data_file(key: Column) -> Column:
    return key.rlike(rf"\.(?i:{'|'.join(DATA_FORMATS)})\z")


def is_folder_marker(key: Column) -> Column:
    return key.endswith("/")


def is_hidden(key: Column) -> Column:
    """Check whether any path segment starts with an underscore or a dot."""
    return key.rlike("(?:^|/)[_.]")


def is_raw_file(key: Column) -> Column:
    """Check whether the key is a data file under the raw prefix, at any depth."""
    return key.startswith(RAW_PREFIX) & is_data_file(key)


def decode_key(key: Column) -> Column:
    """URL-decode a form-encoded key once: ``+`` is a space and ``%XX`` is a UTF-8 byte.

    A ``%`` outside a valid escape is preserved, and invalid bytes become U+FFFD.
    """
    escaped = regexp_replace(key, r"%(?![0-9A-Fa-f]{2})", "%25")
    # The JVM emits one U+FFFD for an encoded surrogate, whereas Unicode recommends one per byte.
    return url_decode(regexp_replace(escaped, r"%[Ee][Dd](?=%[AaBb])", "%FF"))
