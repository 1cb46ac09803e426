"""Models trained on sales and exam records."""
