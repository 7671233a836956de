"""Structured Streaming jobs: feeds arriving as files, loaded micro-batch by micro-batch."""
from pollbook.streaming.live import live_turnout_by_poll

__all__ = []
