"""Approximate and predictive analytics: data sketches, a forecast and a risk model."""
