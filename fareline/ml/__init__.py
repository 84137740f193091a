"""Tip-amount regression: feature table, training, evaluation, scoring and explanation."""
