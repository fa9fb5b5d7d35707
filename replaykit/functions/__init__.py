"""Column expressions shared by the jobs: identifiers, paths, URLs, clocks and bands.

All are built from ``pyspark.sql.functions`` so they stay inside whole-stage code
generation; none is a Python UDF.
"""

from .columns import (
    absolute_url,
    archive_path,
    buy_type,
    error_text,
    format_run_time,
    listing_url,
    match_id_from_path,
    mmss,
)

__all__ = [
    "absolute_url", "archive_path", "buy_type", "error_text", "format_run_time",
    "listing_url", "match_id_from_path", "mmss",
]
