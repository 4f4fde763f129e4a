"""Column expressions: cleaning, calendar parts, bands, hashing and draws."""
