"""Models trained on the stored labels and counts."""
