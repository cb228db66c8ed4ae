"""Structured Streaming jobs over the order feed and the landing area.

Progress and operator state live in a checkpoint folder; results are written
by ``foreachBatch`` with replace-by-key semantics, so a micro-batch that is
re-run after a failure rewrites the same rows instead of adding them twice.
"""
