"""Structured Streaming jobs.

POS data can arrive months late and late rows must not be dropped, so no watermark could ever expire state.
These jobs therefore keep their state in the tables they maintain, on shared storage, and commit each
micro-batch under its batch ID, which makes replays after a restart idempotent.
"""
