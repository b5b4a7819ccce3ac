"""Serving-layer queries over stored results for the API, dashboard and trading terminal."""
