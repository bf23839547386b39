"""Readers for the cohort's tables and raw delivery formats."""
