"""Incremental jobs that keep tables current as records arrive."""
