"""Column functions: hashing, surrogate keys, time parsing and keys, phone
and room helpers, wire encoding.  All are built-in Spark expressions, so they
stay inside whole-stage code generation."""
