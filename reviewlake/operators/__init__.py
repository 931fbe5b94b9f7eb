"""DataFrame -> DataFrame operators.  None reads files, the clock or the
environment, and none collects rows to the driver."""
