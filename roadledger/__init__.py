"""A traffic-police registry on PySpark: people, vehicles, thefts, fines and driving bans."""

__version__ = "0.1.0"
