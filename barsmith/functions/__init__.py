"""Column expressions: window ends, bar measures as aggregates and their merge, rendering."""
