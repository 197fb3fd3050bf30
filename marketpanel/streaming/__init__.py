"""Structured Streaming jobs that incrementally update stored tables as files arrive.

Bars can be revised years later, so the jobs accept arbitrarily late data and use no watermarks.
State is therefore kept in stored tables, unless it is only a few values per ticker.
Spark replays the last micro-batch after an interruption, and every job here is idempotent on replay.
"""
