"""Session settings, shared scratch space, file access and concurrent Spark actions."""
