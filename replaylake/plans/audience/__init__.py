"""Audience analytics: viewing behaviour, retention, reach and popularity."""
