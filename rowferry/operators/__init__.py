"""DataFrame-to-DataFrame transformations with no database access."""
