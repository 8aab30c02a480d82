"""Reusable column expressions (name folding, number cleaning, codes)."""
