"""Structured Streaming jobs that incrementally update tables from incoming files.

No job sets a watermark, so late data is never dropped.
"""
