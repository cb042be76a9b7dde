"""Model fitting. Every pass over the data runs in Spark; only parameters reach the driver."""
