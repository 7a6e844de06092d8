"""Models trained on the shop's tables. Training is deterministic for a given input."""
