"""Machine learning models for customers, products and revenue. Predictions use only data from before a cutoff."""
