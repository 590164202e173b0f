"""Readers for the landed message logs, the refined archive and model snapshots."""
