"""Structured Streaming jobs: the refiner and the learner as file streams with per-batch sinks."""
