"""Column expressions that run in the JVM and are independent of time zone and ANSI mode."""
