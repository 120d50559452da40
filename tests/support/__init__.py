"""Test helpers for generating synthetic source tables and comparing results."""
