"""Fraud models built on warehouse columns, with temporal validation on relative time."""
