"""Reusable ``DataFrame -> DataFrame`` transformations parameterized by columns and rules."""
