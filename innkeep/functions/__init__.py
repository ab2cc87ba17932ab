"""Column expressions shared by the jobs. All run natively in the JVM, and none reads data."""
