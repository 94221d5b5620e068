"""Built-in Spark column expressions used by every job."""
