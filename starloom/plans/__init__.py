"""DataFrame-to-DataFrame transformations for the warehouse. Nothing in this package writes a table."""
