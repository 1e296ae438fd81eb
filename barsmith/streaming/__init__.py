"""Streams: sources, the live job, event-time windows, and bars from keyed state and timers."""
