"""Jobs that ingest exchange feeds and recorded files into the trade topic."""
