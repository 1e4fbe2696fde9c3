"""Input table definitions and storage for job output tables."""
