"""Register the tables and views under persistent names in a Spark catalog."""
