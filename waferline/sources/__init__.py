"""Utilities for reading inputs and writing named tables."""
