"""Conversion paths and the data-driven attribution built on them.

Within a date range, each user's sessions are split into paths after every conversion. Any remaining
sessions form a final, unconverted path. A session without a channel appears as ``(none)``.
"""
