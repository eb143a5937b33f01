"""Relational operators over the booking model: unions, lookups, checks, reshaping, identity."""
