"""Lossless encoding of actions as partition values.

Actions are free text from producers. As a partition value, an empty string would be read back as
null, and `view` and `View` would collide on case-insensitive file systems. Only simple lowercase
names are therefore stored as is; all others are hex-encoded. Readers derive the action from the
partition value alone, so an ordinary filter on it gets partition pruning.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

ACTION_FOLDER = "action_folder"

# Actions too long for a folder name share this partition and are read from its data files.
LONG_ACTIONS = "~long"
MAX_ACTION_BYTES = 100

ACTION_FROM_FOLDER = (
    f"if(startswith({ACTION_FOLDER}, '~'), "
    f"string(unhex(substr({ACTION_FOLDER}, 2))), string({ACTION_FOLDER}))"
)


def is_long_action() -> Column:
    return F.octet_length("action") > MAX_ACTION_BYTES


def action_folder() -> Column:
    """Return a row's partition value, or null if its action is null."""
    return (
        F.when(is_long_action(), LONG_ACTIONS)
        .when(F.col("action").rlike(r"^[a-z][a-z0-9_]*\z"), F.col("action"))
        .otherwise(F.concat(F.lit("~"), F.hex("action")))
    )
