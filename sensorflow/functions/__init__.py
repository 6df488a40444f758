"""Column expressions shared by every job."""

from sensorflow.functions.names import clean_name
from sensorflow.functions.timeparse import arrival_time, hour_start, sample_epoch, sample_time
from sensorflow.functions.values import value_double

__all__ = ["arrival_time", "clean_name", "hour_start", "sample_epoch", "sample_time", "value_double"]
