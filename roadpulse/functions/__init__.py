"""Column expressions: payload decoding and encoding, times, hand-written records."""
