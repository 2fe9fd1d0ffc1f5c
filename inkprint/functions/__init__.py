"""Column expressions: paths, decoding, line splitting, tokenizing, word counting."""
