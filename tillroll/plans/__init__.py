"""Business rules for each layer, expressed as DataFrame plans. This package does not write tables."""
