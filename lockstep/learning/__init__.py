"""Machine learning models trained on returns and the stress gauge."""
