"""Column expressions used by the digit audits."""
