"""Structured Streaming jobs over the landed headline log and event archives.

Streams read landed files from a directory (``maxFilesPerTrigger`` bounds a
micro-batch), keep aggregation state in Spark's state store on the executors,
and publish results to tables through ``foreachBatch`` writes keyed by batch
id, so a retried batch overwrites its own output instead of adding to it.
Every query has its own checkpoint folder, so a restart neither loses nor
recounts files.
"""
