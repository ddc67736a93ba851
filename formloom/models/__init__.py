"""Statistical models. Spark aggregates the data into fixed-size summary statistics."""
