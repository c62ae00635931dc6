"""Column expressions shared by the operators: money, text, time and rules."""
