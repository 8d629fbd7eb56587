"""Machine learning models for review sentiment and customer behavior."""
