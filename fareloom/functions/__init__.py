"""Column expressions for UTC timestamps, strict string parsing, surrogate keys and code-to-label mappings."""
