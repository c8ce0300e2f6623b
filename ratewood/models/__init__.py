"""Fitting, tuning, scoring and persistence of claim-frequency models."""
