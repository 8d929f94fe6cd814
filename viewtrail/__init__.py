"""Spark jobs for cleaning, generating, reporting on and modelling a video site's watch history."""

__version__ = "0.1.0"
