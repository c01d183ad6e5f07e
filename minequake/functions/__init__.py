"""Scalar Column functions: time, text keys, geometry and array helpers."""

from minequake.functions.geometry import angle_degrees, azimuth, distance3d, point_on_line, takeoff
from minequake.functions.text import (blast_id, event_link, fixed2, log_heading_keys, shift_id,
                                      survey_heading_keys)
from minequake.functions.time import (add_seconds, from_epoch_ns, from_local, iso_millis, look_back,
                                      sample_time, seconds_between, to_epoch_ns, to_local)

__all__ = [
    "add_seconds", "angle_degrees", "azimuth", "blast_id", "distance3d", "event_link", "fixed2",
    "from_epoch_ns", "from_local", "iso_millis", "log_heading_keys", "look_back", "point_on_line",
    "sample_time", "seconds_between", "shift_id", "survey_heading_keys", "takeoff", "to_epoch_ns",
    "to_local",
]
