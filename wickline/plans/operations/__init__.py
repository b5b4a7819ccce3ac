"""Operational reports for monitoring the platform."""
