"""Models trained on the order history."""
