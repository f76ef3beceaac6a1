"""Listings and exports of the video catalogue."""
