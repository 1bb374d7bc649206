"""Operators for preparing training text: cleaning, joining, sampling and archiving document tables."""
