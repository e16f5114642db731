"""DataFrame -> DataFrame operators of the squad jobs."""
