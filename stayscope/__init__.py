"""Profile, clean and model hotel bookings on Spark, from raw exports to ranked classifiers."""

__version__ = "0.1.0"
