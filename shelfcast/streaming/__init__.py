"""Incremental versions of the batch jobs, built on Structured Streaming.

Each job processes the files that have arrived since its last run with the same ``output_dir``, then
stops and returns the current result. State and checkpoints are stored in that directory, so a job
can be interrupted at any point and restarted without losing or duplicating rows.

No watermarks are used: duplicates, late records and late labels are handled regardless of delay,
and files may arrive in any order.
"""
