"""Feature engineering on clean sales: splits, id indexing, target encodings and scalers."""
