"""Column-agnostic DataFrame -> DataFrame operators."""
