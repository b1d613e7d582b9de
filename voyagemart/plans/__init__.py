"""Transformations from each source to the star schema, and cube queries over it. Nothing here publishes data."""
