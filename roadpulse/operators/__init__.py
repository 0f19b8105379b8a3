"""DataFrame -> DataFrame building blocks, each a plain Spark plan."""
