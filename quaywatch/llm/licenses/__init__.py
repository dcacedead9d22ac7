"""License notice detection using template alignment."""
