"""Structured Streaming: watermarked windows, the per-patient detector, sinks, the monitor."""
