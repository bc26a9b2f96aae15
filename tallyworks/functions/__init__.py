"""Column expressions made of built-in functions. Unreadable input gives null, never an error."""
