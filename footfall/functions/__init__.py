"""Column expressions: parsing of dirty text, calendar and weather attributes."""
