"""Storage layer: published stores and the shared scratch directory."""
