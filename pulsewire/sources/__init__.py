"""Readers and writers for the landed inputs."""
