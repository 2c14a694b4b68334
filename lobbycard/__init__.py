"""Enrich poster sales with film catalogue data and keep the sales warehouse up to date."""
