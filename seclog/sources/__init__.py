"""Readers and writers: stored tables, raw lines, CSV hand-offs, the directory."""
