"""Data sources: landed tables, topics, venue feeds, recorded files and commit logs."""
