"""The versioned account model: ingestion from landing lines, and the reports built on it."""
