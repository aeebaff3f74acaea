"""Column helpers built only from Spark SQL expressions, so they stay inside
whole-stage code generation and push no rows through Python."""
