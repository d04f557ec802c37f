"""DataFrame -> DataFrame building blocks of the load."""
