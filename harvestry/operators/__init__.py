"""Domain-agnostic DataFrame operators, each designed to handle key skew."""
