"""Column expressions: lenient casts, sketch hashing, money sums, text rendering."""
