"""Column expressions for JSON payloads, local dates and times, text search, monetary amounts and labels."""
