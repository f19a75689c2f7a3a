"""DataFrame transformations. Jobs are responsible for reading and writing the data mart."""
