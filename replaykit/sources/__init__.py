"""Readers for the raw inputs: crawled pages, download responses, task runs,
the weapon catalog, parsed event tables, landed archives and replay documents."""
