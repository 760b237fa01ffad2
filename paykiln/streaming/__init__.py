"""Structured Streaming jobs that keep a store's tables up to date.

No job uses a watermark: payments can arrive hours to weeks late, and late data must not be dropped.
"""
