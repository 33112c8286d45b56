"""Column expressions: parsing, number formatting and document texts."""
