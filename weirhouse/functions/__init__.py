"""Column expressions for staged fields, dates, text, JSON, codecs and arithmetic."""
