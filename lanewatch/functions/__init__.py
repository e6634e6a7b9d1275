"""Column expressions. All run JVM-side inside whole-stage code generation."""
