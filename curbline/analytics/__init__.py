"""Demand metrics computed from standardized pickup records."""
