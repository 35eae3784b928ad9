"""Column expressions shared by the sources and operators. All of them run inside the JVM."""
