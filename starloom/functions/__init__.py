"""Column expressions: time conversions, calendar parts, key hashes and text cleaning."""
