"""Column expressions: payload codecs, time measures and text keys."""
