"""Corpus operator tests. All texts, addresses and credentials in the test data are synthetic."""
