"""Column expressions: JSON values, UTC times, money, message bodies and log lines."""
