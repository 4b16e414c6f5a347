"""Column expressions shared by the jobs. All use built-in Spark SQL functions, so they run in the JVM."""
