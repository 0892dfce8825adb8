"""End-to-end pipelines, one module per domain."""
