"""Fit the feature scaling parameters and cluster centres used for scoring."""
