"""Column expressions used by the jobs: parsing, recoding, time buckets, text."""
