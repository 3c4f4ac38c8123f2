"""DataFrame transformations over typed tables."""
