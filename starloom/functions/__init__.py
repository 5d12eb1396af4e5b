"""Column expressions: strict parsing, calendar fields, hashes and JSON payloads."""
