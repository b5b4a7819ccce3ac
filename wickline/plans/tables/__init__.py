"""Jobs that merge, load, repair and rebuild tables."""
