"""Multi-stage jobs: the stored preparation and the clustering runs."""
