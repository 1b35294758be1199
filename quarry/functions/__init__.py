"""Column expressions shared by the operators. All run inside the JVM except
the lexical embedding, which is an Arrow-batched pandas function."""
