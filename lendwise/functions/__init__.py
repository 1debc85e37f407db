"""Column expressions shared by the operators (all JVM-side built-ins), and the
chi-square tail probability used by the independence tests."""
