"""Models trained on human annotations and usage patterns of dictionary entities."""
