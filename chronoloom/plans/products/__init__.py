"""Reports on tracked products, all derived from the change log."""
