"""Column expressions shared by the operators. They all run inside the JVM."""
