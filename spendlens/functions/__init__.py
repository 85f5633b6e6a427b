"""Column expressions shared by the operators: dates, money, windows and text."""
