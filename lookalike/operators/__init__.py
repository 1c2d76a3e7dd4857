"""DataFrame -> DataFrame building blocks of the similarity jobs."""
