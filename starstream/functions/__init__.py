"""Scalar column expressions used across the pipelines: ``time`` and ``values``."""
