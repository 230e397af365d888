"""Idempotent loads that keep stored tables up to date."""
