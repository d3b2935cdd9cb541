"""Named end-to-end jobs over a folder of input tables.

Each job takes ``(spark, folder)`` and returns its result DataFrame. Jobs with
side outputs (sinks, reports, progress) write them under a fresh run folder
in the session's checkpoint folder.
"""
