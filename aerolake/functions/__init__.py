"""Column functions: each maps Columns to a Column and stays inside codegen."""

from aerolake.functions.keys import sensor_id_from_key, sensor_id_from_text
from aerolake.functions.times import (
    wall_clock_time,
    wall_clock_text,
    parse_time,
    exact_time,
    zoned_time,
    round_time,
    floor_time,
    time_label,
)
from aerolake.functions.values import to_float, to_double, finite, number, round_value

__all__ = [
    "sensor_id_from_key",
    "sensor_id_from_text",
    "wall_clock_time",
    "wall_clock_text",
    "parse_time",
    "exact_time",
    "zoned_time",
    "round_time",
    "floor_time",
    "time_label",
    "to_float",
    "to_double",
    "finite",
    "round_value",
    "number",
]
