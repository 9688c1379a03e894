"""changestream: Spark jobs for wiki change-event feeds.

The package turns captured event-stream frames into a message log, validates
and normalises messages into a keyed raw table, and rolls the raw table up
into hourly activity reports.  Every job is a DataFrame transformation, so
the same code runs in batch and in Structured Streaming micro-batches.

Layout:

* ``functions``  column expressions (JSON decoding, identities, UTC buckets)
* ``operators``  DataFrame -> DataFrame building blocks
* ``sources``    table scans, frame/message readers and sinks
* ``plans``      whole jobs over a folder of tables, returning DataFrames
* ``streaming``  Structured Streaming versions of the jobs
"""

__version__ = "0.1.0"
