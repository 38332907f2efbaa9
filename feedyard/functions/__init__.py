"""Column functions: text cleaning, strict JSON decoding, record parsers."""
