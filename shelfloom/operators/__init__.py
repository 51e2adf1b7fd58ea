"""Domain-independent relational operators that tolerate heavy key skew."""
