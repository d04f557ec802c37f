"""Column -> Column helpers; all run inside the JVM as built-in expressions."""
