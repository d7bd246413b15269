"""Readers for the lab database tables and calibration log exports, and writers for report tables."""
