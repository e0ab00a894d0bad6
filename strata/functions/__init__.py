"""Column expressions for money, time, JSON and CSV that never raise on invalid input values."""
