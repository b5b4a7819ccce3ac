"""Output sinks. Writes are atomic, and batch replays are idempotent."""
