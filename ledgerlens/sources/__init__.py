"""Reading the raw inputs, normalising them, and storing tables."""
