"""Read raw sources and write the intermediate tables shared between jobs."""
