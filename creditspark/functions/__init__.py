"""Column builders and scalar statistics used by the operators."""
