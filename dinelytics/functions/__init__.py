"""Column expressions used across the layers; all run inside the JVM."""
