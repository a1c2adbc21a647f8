"""Incremental versions of the jobs on Structured Streaming.

Raw lines arrive as Parquet files (host, source_file, line_no, received_at,
line) in a landing folder, as a log shipper delivers them.  Every job keeps
its progress in a checkpoint folder, so a stopped job resumes where it left
off without losing or repeating lines.  No watermark is set: late lines
count like any other, so aggregate state lives as long as its key.
"""
