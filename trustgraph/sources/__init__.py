"""Readers and writers.

Typed tables are Parquet.  Raw inputs arrive as text lines -- JSON review feeds, edge
lists, catalogue CSV -- and each has a parser that turns a DataFrame of lines into typed
rows plus a quarantine of the lines it could not accept, so a bad line never stops a job
silently or vanishes without a trace.
"""

from trustgraph.sources.catalog_csv import (catalog_csv_rejects, parse_movie_csv,
                                            parse_tag_csv, quote_blind_fields, read_movies,
                                            read_tags)
from trustgraph.sources.edges import parse_edge_lines, read_edges, validate_edge_lines
from trustgraph.sources.feed import (classify_feed_lines, invalid_review_lines,
                                     parse_review_feed, read_review_feed)
from trustgraph.sources.tables import read_table
from trustgraph.sources.text_io import (read_counts, read_edge_folder, read_lines,
                                        read_numbered_lines, write_counts, write_edges)

__all__ = [
    "catalog_csv_rejects", "classify_feed_lines", "invalid_review_lines", "parse_edge_lines",
    "parse_movie_csv", "parse_review_feed", "parse_tag_csv", "quote_blind_fields",
    "read_counts", "read_edge_folder", "read_edges", "read_lines", "read_movies",
    "read_numbered_lines", "read_review_feed", "read_table", "read_tags",
    "validate_edge_lines", "write_counts", "write_edges",
]
