"""General-purpose DataFrame operators that Spark lacks, designed to spread skewed keys across tasks."""
