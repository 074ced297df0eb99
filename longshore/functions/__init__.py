"""Column expressions: segment hashes, COPY text, strict JSON and typed text values."""
