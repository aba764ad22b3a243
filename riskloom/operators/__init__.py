"""DataFrame -> DataFrame building blocks. Operators take no session, read no clock and draw
no random numbers: run timestamps, thresholds and lists are arguments."""
