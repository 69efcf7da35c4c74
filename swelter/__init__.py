"""Heat analytics for networks of temperature and humidity sensors, on Apache Spark."""

__version__ = "0.1.0"
