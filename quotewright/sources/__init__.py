"""Schema definitions, input table readers and partitioned output tables."""
