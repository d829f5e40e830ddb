"""Generic DataFrame operators that are independent of the registry and stay parallel under skew."""
