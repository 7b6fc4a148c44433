"""Tests for the training-data operators. All text, addresses and numbers are synthetic."""
