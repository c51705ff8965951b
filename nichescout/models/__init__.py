"""Models that impute missing catalogue values and predict game performance."""
