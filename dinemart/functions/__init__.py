"""Column expressions for parsing raw warehouse values. Invalid input yields null."""
