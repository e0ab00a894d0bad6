"""DataFrame transformations for order data. Nothing in this package modifies a table."""
