"""Models trained on fleet telemetry and alerts."""
