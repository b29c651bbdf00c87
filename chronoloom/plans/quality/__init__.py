"""Technical and business data quality checks on source tables and job outputs."""
