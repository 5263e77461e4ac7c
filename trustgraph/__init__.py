"""trustgraph: rating-graph fraud scoring and movie-catalogue counts on Spark.

The package is a set of plain functions that take and return DataFrames:

* ``sources``   -- readers and writers: typed tables, raw JSON review feeds, edge-list
                   text, catalogue CSV lines, tab-separated count files.
* ``functions`` -- column-level building blocks: token splitting, rating rescaling,
                   quote-blind field projection.
* ``operators`` -- the relational work: graph build, REV2 scoring cycles, catalogue
                   counts, rankings, approximate statistics.
* ``plans``     -- end-to-end jobs that chain the operators and write their tables.
* ``streaming`` -- Structured Streaming versions of the graph build, the feed parser
                   and the running token counts.
"""

__all__ = ["functions", "operators", "plans", "sources", "streaming"]
