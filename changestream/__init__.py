"""Spark-native analytics for feeds of wiki change events.

The package turns raw topic records, captured feed lines and keyed archive
exports into windowed activity counts, anomaly flags, keyed archives and
dashboard report tables.  Every transform is a DataFrame-to-DataFrame
function, so the same code serves batch jobs and Structured Streaming.

Layout:

* ``functions`` - column expressions (JSON parsing, text helpers, labels).
* ``sources`` - readers and writers for topics, feeds, archives and tables.
* ``operators`` - the DataFrame transforms (events, windows, archive, reports).
* ``plans`` - ready-made jobs that read a data folder and return a result.
* ``streaming`` - the long-running stream jobs built on the same operators.
"""

__version__ = "0.1.0"
