"""Machine learning models for address and demand tasks that fixed rules cannot handle."""
