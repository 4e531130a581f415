"""Feature encoding, training, persistence and evaluation for points prediction models."""
