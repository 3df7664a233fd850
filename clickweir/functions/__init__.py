"""Column expressions for message payloads, timestamp arithmetic and generated names."""
