"""Customer phone pipelines: cross-system consolidation, ranking, history, and data stewardship reports."""
