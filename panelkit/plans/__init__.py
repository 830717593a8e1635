"""Jobs composed from the operators: star schema, extracts, reports and checks.

Each job has a builder that takes DataFrames and returns the lazy result,
and an entry point ``name(spark, source_dir)`` that reads the feeds of one
input folder, runs the builder and, where the job produces a stored table,
writes it under the session's warehouse folder before returning a scan of it.
"""
