"""Column-expression building blocks (all JVM-side built-ins unless a module says otherwise)."""
