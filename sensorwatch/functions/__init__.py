"""Column expressions shared by the operators (all JVM-side built-ins)."""

from sensorwatch.functions.numbers import is_finite, is_numeric_text, numeric_text_to_double
from sensorwatch.functions.ids import is_uuid_text, uuid_from_hash
from sensorwatch.functions.time import epoch_millis, from_epoch_millis, from_epoch_seconds_text

__all__ = [
    "is_finite", "is_numeric_text", "numeric_text_to_double",
    "is_uuid_text", "uuid_from_hash",
    "epoch_millis", "from_epoch_millis", "from_epoch_seconds_text",
]
