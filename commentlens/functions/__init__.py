"""Column expressions: text cleaning, timestamps, exact rounding and labels."""
