"""Plan shapes that keep very large keys from landing in one task."""

from sensorwatch.plans.moments import add_one, merge_moments
from sensorwatch.plans.ordered import DEFAULT_SPAN, add_bucket, ordered_previous, ordered_prior_max
from sensorwatch.plans.sizing import cross_small, fits_broadcast, join_small

__all__ = ["DEFAULT_SPAN", "add_bucket", "ordered_previous", "ordered_prior_max", "merge_moments", "add_one",
            "join_small", "cross_small", "fits_broadcast"]
