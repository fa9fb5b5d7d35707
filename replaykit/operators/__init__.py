"""DataFrame-to-DataFrame operators: deduplication and loads, HTML extraction,
derived game columns, game statistics and data-quality reports."""
