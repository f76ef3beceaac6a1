"""Replay pending requests of all kinds in submission order."""
