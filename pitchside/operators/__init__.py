"""DataFrame transformations that process all matches at once and do not write tables."""
