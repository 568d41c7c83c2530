"""Column expressions: strict integer parsing of text fields and compact JSON rendering."""
