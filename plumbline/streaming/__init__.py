"""Structured Streaming jobs that update tables incrementally as Parquet or CSV files arrive.

None of them uses a watermark, because rows that arrive months late must still be processed. Results are independent
of micro-batch boundaries, arrival order and restarts, except that the intake job numbers records in arrival order.
"""
