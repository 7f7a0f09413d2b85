"""Analyses of the bronze history, which retains the snapshots that silver overwrites."""
