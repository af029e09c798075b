"""Analyses of the open swaps in the filing mart."""
