"""Models for imputing values that are missing from the inputs."""
