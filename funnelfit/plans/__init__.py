"""Distributed execution utilities: skew handling, staging and multi-pass aggregation."""
