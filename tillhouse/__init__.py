"""A retail data warehouse on Apache Spark: load a shop's feeds into a star schema and report on it."""
