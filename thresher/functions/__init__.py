"""Column expressions and small helpers shared by the sources and operators."""
