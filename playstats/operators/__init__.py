"""Relational building blocks: items, plays, windows, measures, artists."""
