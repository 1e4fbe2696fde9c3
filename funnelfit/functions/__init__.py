"""Row-level SQL expressions and scalar helpers."""
