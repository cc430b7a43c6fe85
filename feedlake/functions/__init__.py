"""Column expressions shared by the operators: paths, keys, dates and text."""
