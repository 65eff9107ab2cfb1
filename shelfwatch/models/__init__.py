"""Models fitted with Spark on the stored catalogue. Only bounded-size parameters are collected to the driver."""
