"""Operators for preparing training text: filtering, deduplication,
decontamination, tokenisation and chat formatting."""
