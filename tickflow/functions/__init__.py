"""Column expressions for timestamps, JSON parsing and tick validation."""
