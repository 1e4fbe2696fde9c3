"""Parse raw input into typed records and compute upserts for the stored tables."""
