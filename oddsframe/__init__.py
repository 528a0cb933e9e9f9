"""oddsframe: Spark jobs that turn captured betting pages into odds and results tables.

A captured page is one row of the ``snapshots`` table. The feed parsers work on
each page inside its own row, with Spark's array functions, so turning pages
into odds needs no shuffle. Results are keyed by content and merged with one
shuffle on the key.

Subpackages:

* ``sources``   -- declared-schema readers, HTML element extraction, CSV lines.
* ``functions`` -- column expressions: patterns, price and time parsing, arrays.
* ``operators`` -- DataFrame -> DataFrame building blocks.
* ``plans``     -- whole jobs (one per feed, results, ingest) and sinks.
* ``streaming`` -- incremental ingestion with Structured Streaming.
"""

__version__ = "0.1.0"
