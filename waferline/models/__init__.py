"""Machine learning models built on MLlib and Spark aggregations."""
