"""Document stores, similarity search and retrieval-augmented generation (RAG)."""
