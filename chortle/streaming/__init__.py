"""Structured Streaming jobs: ingest, totals, scoring and exports as data arrives.

Every job reads a table as a stream, writes through ``foreachBatch`` into
folders keyed by the micro-batch id (overwritten if a batch is replayed), and
keeps its progress in a checkpoint folder, so a restart neither skips nor
repeats input.
"""
