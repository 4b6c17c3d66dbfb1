"""Structured Streaming jobs that incrementally update tables as files arrive.

They use the same operators as the batch jobs. None uses a watermark, because late data must never
be dropped, and each can be restarted without losing or duplicating rows.
"""
