"""Weighted rules: the data model (`model`), built-in rules (`catalog`) and JSON serialization (`storage`)."""
