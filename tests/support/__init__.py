"""Synthetic tables, file writers and brute-force geometry helpers for the tests."""
