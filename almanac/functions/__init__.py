"""Column expressions: slicing, trimming, number parsing, rounding, unit conversion, calendar checks."""
