"""The reconstruction network, in NumPy, for use inside Spark tasks."""
