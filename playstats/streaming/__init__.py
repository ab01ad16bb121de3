"""Streaming jobs: the incremental fact load driven by a stream of deliveries."""
