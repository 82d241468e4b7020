"""Readers and writers: raw feeds with declared schemas, line-delimited JSON, HTTP page
fetches, JDBC tables and versioned publication of curated tables."""

from ledgerline.sources.feeds import feed_path, read_feed, read_json_lines
from ledgerline.sources.tables import publish_tables, read_published, shared_root

__all__ = [
    "feed_path",
    "publish_tables",
    "read_feed",
    "read_json_lines",
    "read_published",
    "shared_root",
]
