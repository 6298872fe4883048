"""Operators for preparing language-model training text: mixing, filtering, de-duplication and encoding."""
