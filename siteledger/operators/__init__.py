"""DataFrame-to-DataFrame operators grouped by business domain."""
