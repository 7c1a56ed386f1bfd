"""Column expressions: text tests and rendering, report bands, subject line, encoding."""
