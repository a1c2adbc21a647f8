"""Whole jobs: ingest, merge, hunt, export, audit and the full refresh."""
