"""SQL builders for error-free floating-point transformations (Dekker, 1971)."""


def round_to_binary_places(value: str, binary_places: int) -> str:
    """Return SQL that rounds to the nearest multiple of `2**-binary_places`, so the results sum exactly."""
    return f"(rint(({value}) * {2.0**binary_places}D) * {2.0**-binary_places}D)"


def upper_half(value: str) -> str:
    """Return SQL for a column's high 26 significand bits, as `<value>_top`. Products of these halves are exact."""
    scaled = f"{value} * {2**27 + 1}D"
    return f"{scaled} - ({scaled} - {value}) AS {value}_top"


def product_rounding_error(x: str, y: str) -> str:
    """Return SQL for the rounding error of `x * y`. Requires the `upper_half` column of both operands."""
    x_low = f"({x} - {x}_top)"
    y_low = f"({y} - {y}_top)"
    return f"({x}_top * {y}_top - {x} * {y} + {x}_top * {y_low} + {x_low} * {y}_top + {x_low} * {y_low})"
