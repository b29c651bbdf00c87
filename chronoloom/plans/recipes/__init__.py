"""Example queries to use as templates for new jobs. Each demonstrates one building block on the source tables."""
