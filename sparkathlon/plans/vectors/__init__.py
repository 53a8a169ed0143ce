"""Jobs and queries on precomputed embeddings: classification, retrieval and pooling."""
