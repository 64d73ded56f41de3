"""Column functions shared by the jobs (all Spark SQL built-ins)."""
