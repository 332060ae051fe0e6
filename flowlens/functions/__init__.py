"""Column expressions: label parsing, numeric coercion, arrays and seeded hashing."""
