"""Column expressions. All use Spark's built-in functions, so they run entirely in the JVM."""
