"""Matching addresses with each other and with the street register."""
