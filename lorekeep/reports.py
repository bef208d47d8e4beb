"""Figures that jobs report beside their result, through the ``lorekeep`` logger."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame

log = logging.getLogger("lorekeep")


def report_rows(df: DataFrame, what: str) -> int:
    """Count the rows of ``df`` and log ``what`` with the number. Runs the frame once."""
    rows = df.count()
    log.info("%s: %d rows", what, rows)
    return rows
