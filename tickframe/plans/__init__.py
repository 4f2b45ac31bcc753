"""Whole jobs composed from the operators: replay builds, evaluation, calibration, training prep."""
