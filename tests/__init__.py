"""Test suite for curbline."""
