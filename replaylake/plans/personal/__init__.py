"""Personalised pages, recommendations and emails, computed in batch for all users."""
