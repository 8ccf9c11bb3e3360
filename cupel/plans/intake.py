"""Ingest the feeds of one run or batch, producing cleaned orders and a per-file outcome report."""

from __future__ import annotations

import logging
from collections.abc import Iterable
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, collect_set, count_if, lit, when

from cupel.errors import MissingColumnError
from cupel.operators import feeds
from cupel.operators.clean import clean_feed, union_orders
from cupel.sinks.tables import overwrite_parquet
from cupel.storage import ScratchSpace

log = logging.getLogger(__name__)

_REPORT_COLUMN_TYPES = {
    "format": "string",
    "outcome": "string",
    "lacks": "string",
    "row_count": "bigint",
}
# Outcomes that do not drop any orders.
_NON_ERROR_OUTCOMES = ("ready", "empty", "hidden")


class FeedIngestor:
    """Ingests feeds of any format and layout. Orders are readable while ``scratch`` is open."""

    def __init__(self, scratch: ScratchSpace):
        self._scratch = scratch
        self._tables: list[DataFrame] = []
        self._text: dict[str, DataFrame] = {}
        self._files: list[DataFrame] = []

    def add_table(self, feed: DataFrame, file_format: str) -> None:
        """Add a parsed feed. A non-empty feed must have product and customer columns."""
        if not feed.isEmpty():
            self._tables.append(clean_feed(feed).withColumn("format", lit(file_format)))

    def add_parquet(self, tables: Iterable[DataFrame]) -> None:
        """Add Parquet scans, rejecting the files of any scan that is missing a required column."""
        for table in tables:
            try:
                self.add_table(table, "parquet")
            except MissingColumnError:
                self.note(
                    feeds.aggregate_file_layouts(
                        feeds.detect_table_layouts(table, "parquet")
                    )
                )

    def add_csv(self, blocks: DataFrame) -> None:
        """Add the CSV files in ``blocks``. Files of unknown format are also reported here."""
        non_json_blocks = blocks.filter("format IS DISTINCT FROM 'json'")
        self.note(
            feeds.aggregate_file_layouts(feeds.detect_block_layouts(non_json_blocks))
        )
        self._text["csv"] = feeds.clean_csv(blocks)

    def add_json(self, blocks: DataFrame, ignore_case: bool = True) -> None:
        """Add the JSON Lines files in ``blocks``."""
        parsed = self._scratch.store(feeds.parse_json(blocks, ignore_case))
        layouts = feeds.aggregate_file_layouts(parsed)
        self.note(layouts)
        self._text["json"] = feeds.clean_json(
            parsed, self._scratch.store(layouts.filter("uneven"))
        )

    def note(self, file_outcomes: DataFrame) -> None:
        """Add rows with a ``file_id`` and an ``outcome`` to the report."""
        existing = {name: col(name) for name in file_outcomes.columns}
        columns = (
            existing.get(n, lit(None)).cast(dtype).alias(n)
            for n, dtype in _REPORT_COLUMN_TYPES.items()
        )
        self._files.append(
            file_outcomes.select(col("file_id").cast("string"), *columns)
        )

    def finish(self, report_path: str) -> tuple[DataFrame | None, int]:
        """Write the report and return the cleaned orders, if any, and the rejected file count."""
        ready_formats, rejected_count = [], 0
        if self._files:
            report = reduce(lambda acc, df: acc.union(df), self._files)
            outcome = col("outcome")
            stats = overwrite_parquet(report, report_path).agg(
                collect_set(when(outcome == "ready", col("format"))),
                count_if(~outcome.isin(*_NON_ERROR_OUTCOMES)),
            )
            ready_formats, rejected_count = stats.first()
        if rejected_count:
            log.warning(
                "%d files were refused; %s tells why", rejected_count, report_path
            )
        cleaned = [
            orders.drop("file_id")
            for fmt, orders in self._text.items()
            if fmt in ready_formats
        ]
        cleaned += self._tables
        return union_orders(cleaned) if cleaned else None, rejected_count
