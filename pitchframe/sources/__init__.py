"""Readers for the delivered tables and landed provider payloads, and writers of results."""
