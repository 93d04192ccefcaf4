"""Column expressions: encoding, decoding, message parsing and text rendering."""
