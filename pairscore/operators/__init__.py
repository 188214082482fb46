"""DataFrame-to-DataFrame building blocks of the similarity jobs."""
