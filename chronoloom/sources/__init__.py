"""Storage layer: declared schemas, readers, commit-based tables and scratch space."""
