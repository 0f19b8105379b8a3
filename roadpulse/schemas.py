"""Fixed schemas of every record the package reads or writes.

All fields are nullable.  ``spacing`` is a double: the simulator reports
fractional gaps, and an integer field would silently turn them into nulls.
"""

from pyspark.sql import types as T

# One vehicle at one simulation step, as the simulator exports it.
TRAJECTORY = T.StructType(
    [
        T.StructField("index", T.LongType()),
        T.StructField("name", T.StringType()),
        T.StructField("orig", T.StringType()),
        T.StructField("dest", T.StringType()),
        T.StructField("t", T.DoubleType()),
        T.StructField("link", T.StringType()),
        T.StructField("x", T.DoubleType()),
        T.StructField("s", T.DoubleType()),
        T.StructField("v", T.DoubleType()),
    ]
)
TRAJECTORY_COLUMNS = [f.name for f in TRAJECTORY.fields]

# The eight fields of one message payload, in wire order.
OBSERVATION = T.StructType(
    [
        T.StructField("name", T.StringType()),
        T.StructField("origin", T.StringType()),
        T.StructField("destination", T.StringType()),
        T.StructField("time", T.TimestampType()),
        T.StructField("link", T.StringType()),
        T.StructField("position", T.DoubleType()),
        T.StructField("spacing", T.DoubleType()),
        T.StructField("speed", T.DoubleType()),
    ]
)
OBSERVATION_FIELDS = [f.name for f in OBSERVATION.fields]
NUMBER_FIELDS = ["position", "spacing", "speed"]

# The payload as the JSON parser sees it: time stays text so that its format
# can be checked exactly before it becomes a timestamp.
PAYLOAD_JSON = T.StructType(
    [
        T.StructField(f.name, T.StringType() if f.name == "time" else f.dataType)
        for f in OBSERVATION.fields
    ]
)

# A stored observation: the payload plus the micro-batch that wrote it.
STORED_OBSERVATION = T.StructType(
    OBSERVATION.fields + [T.StructField("batch_id", T.LongType())]
)
STORED_OBSERVATION_COLUMNS = [f.name for f in STORED_OBSERVATION.fields]

# A stored link statistics row: one per micro-batch and link.
LINK_STATS = T.StructType(
    [
        T.StructField("time", T.TimestampType()),
        T.StructField("link", T.StringType()),
        T.StructField("vcount", T.IntegerType()),
        T.StructField("vspeed", T.DoubleType()),
        T.StructField("batch_id", T.LongType()),
    ]
)
LINK_STATS_COLUMNS = [f.name for f in LINK_STATS.fields]

# Column order of per-batch link statistics as the batch jobs return them.
BATCH_LINK_STATS_COLUMNS = ["batch_id", "time", "link", "vcount", "vspeed"]

# A message as it lands from the broker (the subset of Kafka's row we use).
ENVELOPE = T.StructType(
    [
        T.StructField("topic", T.StringType()),
        T.StructField("partition", T.IntegerType()),
        T.StructField("offset", T.LongType()),
        T.StructField("timestamp", T.TimestampType()),
        T.StructField("key", T.BinaryType()),
        T.StructField("value", T.BinaryType()),
    ]
)

# The road network: one row per directed link.
LINKS = T.StructType(
    [
        T.StructField("link", T.StringType()),
        T.StructField("from_node", T.StringType()),
        T.StructField("to_node", T.StringType()),
        T.StructField("length", T.DoubleType()),
        T.StructField("free_flow_speed", T.DoubleType()),
        T.StructField("lanes", T.IntegerType()),
        T.StructField("signal_group", T.IntegerType()),
    ]
)

# Hand-supplied records for the stored tables.
STORE_INSERT = T.StructType(
    [
        T.StructField("insert_id", T.LongType()),
        T.StructField("target", T.StringType()),
        T.StructField("doc", T.StringType()),
    ]
)
