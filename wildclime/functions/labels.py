"""Label encoding for fixed enumerations, computed per row to avoid a join."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from wildclime.functions.text import match_key
from wildclime.vocabulary import REGIONS


def encode_label(label: Column, labels: Sequence[str]) -> Column:
    """Return the label's index in ``labels``, or 0 for null and unknown labels."""
    return F.greatest(F.array_position(F.lit(list(labels)), label) - 1, F.lit(0))


def decode_label(key: Column, labels: Sequence[str]) -> Column:
    return F.get(F.lit(list(labels)), key.cast("int"))


def region_key(scope: Column, regions: Sequence[str] = REGIONS) -> Column:
    """Return the key of the first region matching ``scope``, or 0. Ignores case and spaces."""
    normalized_scope = match_key(scope)
    matches = F.array(
        *(normalized_scope.contains(region.lower()) for region in regions)
    )
    return F.greatest(F.array_position(matches, True) - 1, F.lit(0))
