"""Streaming jobs whose results do not depend on restarts or micro-batch boundaries."""
