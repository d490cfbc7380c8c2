"""Column expressions shared by the operators: text, tokens, timestamps, rounding."""
