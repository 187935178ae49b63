"""Format Python numbers as SQL literals that round-trip exactly."""


def double(value: float) -> str:
    """Return a DOUBLE literal. A bare `0.5` would parse as DECIMAL, whose arithmetic differs."""
    return f"double('{float(value)!r}')"


def bigint_literal(value: int) -> str:
    """Return a BIGINT literal with the bit pattern of an unsigned 64-bit integer."""
    return f"({value - (value >> 63 << 64)}L)"
