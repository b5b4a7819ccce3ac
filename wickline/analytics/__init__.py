"""Historical market analytics. ``trades`` inputs must be deduplicated and have an event time."""
