"""Column expressions used by the operators (no DataFrame-level logic)."""
