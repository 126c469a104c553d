"""Skew-resistant joins, window functions and graph algorithms."""
