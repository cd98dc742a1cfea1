"""Structured Streaming jobs that update tables incrementally as exports arrive.

Exports arrive days late and out of order, and no row may be dropped, so no job sets a watermark.
State is keyed by date or hour, so it grows with the time span covered, not with traffic volume.
"""
