"""Structured Streaming jobs over landed feeds.

Each job reads a landed table as a stream and processes micro-batches with
``foreachBatch``; outputs and cross-batch state are batch-committed tables in
the shared folder (see ``ledger``), which makes every batch apply exactly once
across restarts.
"""
