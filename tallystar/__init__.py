"""A Spark sales warehouse that loads XML files into a normalized store and a star schema."""

__version__ = "0.1.0"
