"""Column expressions for parsing raw extract values and deriving business categories."""
