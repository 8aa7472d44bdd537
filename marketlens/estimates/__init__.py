"""Sketches and samples that trade a documented approximation error for a small, fixed size."""
