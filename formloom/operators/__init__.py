"""DataFrame transformations. They take no paths and do not modify their inputs."""
