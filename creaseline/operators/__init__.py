"""DataFrame transformations. These operators do not write tables."""
