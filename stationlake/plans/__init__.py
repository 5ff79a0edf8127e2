"""Station-registry jobs built from the generic operators."""
