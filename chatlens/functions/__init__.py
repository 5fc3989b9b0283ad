"""Column expressions: text cleaning, event time, JSON and CSV codecs, names."""
