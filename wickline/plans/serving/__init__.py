"""Serving queries for the API, dashboard and terminal."""
