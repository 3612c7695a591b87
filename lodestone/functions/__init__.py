"""Column expressions: regions, text, JSON, cell bytes, geometry and XML."""
