"""Machine learning models trained on purchases, events and the product catalogue."""
