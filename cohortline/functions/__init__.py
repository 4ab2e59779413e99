"""Column expressions: text cleaning, dates, body measures, distributions."""
