"""Models trained on the sales history with Spark MLlib."""
