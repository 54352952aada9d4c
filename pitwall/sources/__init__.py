"""Feed specs, feed stores, published file layouts and raw catalog tables."""
