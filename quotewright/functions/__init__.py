"""Building blocks shared by the operators: Spark SQL expressions and small DataFrame helpers."""
