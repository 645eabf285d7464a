"""Models trained on warehouse data using Spark ML and DataFrame aggregations."""
