"""Column expressions: type conversions, ratios, quartiles and CSV text handling."""
