"""Structured Streaming jobs that process extract files as they arrive.

Each job reads ``<raw_dir>/<extract name>/`` and writes its checkpoint and output to its own
directory. It can be stopped at any point and restarted without losing or duplicating rows. Files
must arrive in ascending ``row_no`` order. Watermarks are not used because documents that arrive
months late must still be processed.
"""
