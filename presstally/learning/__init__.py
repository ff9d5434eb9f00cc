"""Models trained on the archive: forecasting, classification, clustering and embeddings."""
