"""DataFrame-to-DataFrame transformations that do not depend on the lake or write tables."""
