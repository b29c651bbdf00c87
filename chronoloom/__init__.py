"""Apache Spark jobs for a data warehouse with historized tables."""
