"""DataFrame -> DataFrame building blocks of the network jobs."""
