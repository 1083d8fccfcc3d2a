"""Models trained on the tables, and adapters for pretrained models."""
