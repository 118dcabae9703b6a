"""Models whose training and inference run as Spark jobs."""
