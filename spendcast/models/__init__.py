"""Encoding, feature selection, training, tuning and scoring, on top of MLlib."""
