"""Models trained on daily temperatures."""
