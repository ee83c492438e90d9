"""DataFrame transformations for batch analytics."""
