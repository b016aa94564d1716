"""Batch jobs that read input files and publish tables. Run them with ``python -m plumbline``.

Each job publishes its tables atomically on completion and returns a small summary of its output.
"""
