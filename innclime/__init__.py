"""Spark batch and streaming jobs that compute daily hotel temperatures from point readings."""

__version__ = "0.1.0"
