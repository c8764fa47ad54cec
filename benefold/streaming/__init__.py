"""Structured Streaming jobs that incrementally update stored tables.

Records can arrive arbitrarily late and out of order, so no job uses a watermark: after any sequence
of micro-batches, each table equals what the batch job would compute from all rows received so far.
"""
