FROM days
