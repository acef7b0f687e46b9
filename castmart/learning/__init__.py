"""Machine learning models trained on people and their popularity readings."""
