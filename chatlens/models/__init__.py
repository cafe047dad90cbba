"""Small statistical models of chat activity, trained and applied with Spark."""
