"""Compositions of operators: building the panel, preprocessing, scoring and training."""
