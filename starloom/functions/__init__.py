"""Column expressions that use only built-in Spark SQL functions and are independent of the session time zone."""
