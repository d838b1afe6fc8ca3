"""Column expressions: geometry, text normalisation and measurement parsing."""
