"""pulsewire: news-headline and world-event analytics on Spark.

The package is a set of DataFrame -> DataFrame transforms plus jobs that read
landed tables from a directory and return result DataFrames.

- ``functions``: column expressions (keywords, timestamps, lenient numbers).
- ``sources``: readers and writers for the headline log, feed documents,
  export manifests and event archives.
- ``operators``: reusable operators Spark has no single primitive for
  (substring join, top-k per group, connected components, set similarity join,
  keyed merge).
- ``plans``: the batch jobs, one function per report.
- ``streaming``: the Structured Streaming jobs and live views.
"""

__all__ = ["functions", "sources", "operators", "plans", "streaming"]
