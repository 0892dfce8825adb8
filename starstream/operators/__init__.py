"""DataFrame-to-DataFrame operators shared by the pipelines."""
