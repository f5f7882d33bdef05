"""Composite jobs: processing, report merging, chart tables, holiday analysis and upserts."""
