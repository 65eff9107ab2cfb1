"""Streaming queries that keep warehouse tables up to date as fetches arrive.

By default, none of them uses a watermark: late data is always processed, and results do not depend
on arrival order or micro-batch boundaries.
"""
