"""Models trained on the fact table with Spark aggregations or MLlib. Training data is never collected to the driver."""
