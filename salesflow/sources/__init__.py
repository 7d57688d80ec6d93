"""Readers of the landing area, the uploads and the stored order table."""
