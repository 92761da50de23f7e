"""Exactly-once keyed writes from streams with late, duplicate and out-of-order records."""
