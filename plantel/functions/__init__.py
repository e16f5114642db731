"""Column expressions shared by the jobs.  All run inside the JVM except
the Unicode name key, which is an Arrow-batched pandas UDF."""
