"""ramify: Spark jobs that prepare and profile branching networks of line segments.

A network is a table of segments. Each segment has an id, a start point, an end
point and up to four daughter segment ids. The package ingests raw tab-separated
exports, removes dangling daughter references, numbers the nodes of the network,
finds geometric parents, profiles networks and runs graph analyses, all as
DataFrame plans that Spark distributes.

Layout:

* ``functions``  column expressions (text parsing, float spelling, slots, points)
* ``sources``    readers and writers (parquet tables, export text, snapshots)
* ``operators``  DataFrame -> DataFrame building blocks
* ``plans``      end-to-end pipelines and per-table jobs
* ``streaming``  Structured Streaming versions of the ingest and monitoring jobs
"""

__version__ = "0.1.0"
