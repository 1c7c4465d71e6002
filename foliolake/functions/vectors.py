"""Vector serialization, parsing, validation and normalization."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from foliolake.functions.binding import bind_once

DIMENSION = 32

_NUMBER_PATTERN = r"-?+[0-9]++(?:\.[0-9]++)?+(?:[eE][+-]?+[0-9]++)?+"
_VECTOR_PATTERN = rf"\A{_NUMBER_PATTERN}(?:,{_NUMBER_PATTERN})*+\z"


def vector_string(vector: Column) -> Column:
    """Serialize a vector as a comma-separated string that round-trips through `parse_vector`."""
    return F.array_join(vector.cast("array<string>"), ",")


def _max_abs_component(vector: Column) -> Column:
    """Return the largest absolute component value. Spark orders NaN above infinity."""
    return F.greatest(F.array_max(vector), -F.array_min(vector))


def is_finite_vector(vector: Column, dimension: int = DIMENSION) -> Column:
    """Return whether the array has exactly ``dimension`` elements, all finite and non-null. Never returns null."""
    is_complete = (F.array_size(vector) == dimension) & F.forall(
        vector, lambda x: x.isNotNull()
    )
    return F.coalesce(
        is_complete & (_max_abs_component(vector) < float("inf")), F.lit(False)
    )


def is_finite_nonzero_vector(vector: Column, dimension: int = DIMENSION) -> Column:
    """Return whether the array is a finite, nonzero vector, as required for cosine similarity."""
    return is_finite_vector(vector, dimension) & (_max_abs_component(vector) > 0)


def parse_vector(text: Column, dimension: int = DIMENSION) -> Column:
    """Parse a serialized vector into an (embedding, problem) struct in which exactly one field is null.

    ``problem`` is the first validation error that applies: 'missing', 'not_numeric', 'wrong_dimension' or 'zero'.
    """

    def validate_vector(vector: Column) -> Column:
        validation_error = (
            F.when(text.isNull() | (text == ""), "missing")
            .when(
                vector.isNull() | (_max_abs_component(vector) == float("inf")),
                "not_numeric",
            )
            .when(F.array_size(vector) != dimension, "wrong_dimension")
            .when(_max_abs_component(vector) == 0, "zero")
        )
        return bind_once(
            validation_error,
            lambda error: F.struct(
                F.when(error.isNull(), vector).alias("embedding"),
                error.alias("problem"),
            ),
        )

    return bind_once(
        F.when(text.rlike(_VECTOR_PATTERN), F.split(text, ",").cast("array<double>")),
        validate_vector,
    )


def l2_norm(vector: Column) -> Column:
    """Return the Euclidean norm of the vector."""
    return F.sqrt(F.aggregate(vector, F.lit(0.0), lambda acc, x: acc + x * x))


def divide_vector(vector: Column, divisor: Column) -> Column:
    """Divide each component by a scalar."""
    return bind_once(divisor, lambda scalar: F.transform(vector, lambda x: x / scalar))


def unit_vector(vector: Column) -> Column:
    """L2-normalize the vector, first dividing by its largest absolute component to avoid overflow and underflow."""
    return bind_once(
        divide_vector(vector, _max_abs_component(vector)),
        lambda scaled: divide_vector(scaled, l2_norm(scaled)),
    )
