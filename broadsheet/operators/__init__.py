"""DataFrame transformations. They do not take paths or write output."""
