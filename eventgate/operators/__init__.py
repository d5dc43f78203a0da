"""DataFrame transformations that work on any schema."""
