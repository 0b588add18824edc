"""Structured Streaming jobs that update tables incrementally as feed data arrives.

Carts and responses can arrive weeks late and must not be dropped, so no job sets a watermark.
"""
