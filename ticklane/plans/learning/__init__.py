"""Labelling, training, scoring and evaluation for the price-direction model."""
