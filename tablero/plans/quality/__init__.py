"""Data-quality jobs: constraints the source declares, checked as Spark jobs."""
