"""DataFrame operators that Spark doesn't provide, designed to avoid skew from hot keys."""
