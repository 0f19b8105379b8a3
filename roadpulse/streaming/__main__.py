"""Ingest a message topic into a store until stopped.

    python -m roadpulse.streaming TOPIC STORE [--checkpoint PATH] [--once]
        [--seconds N] [--merge-every N] [--kafka SERVERS]

``TOPIC`` is a folder of landed messages, or with ``--kafka`` the name of a
Kafka topic.  ``STORE`` is the folder of the two stored tables, which the jobs
of ``python -m roadpulse`` take as their tables folder.  Started again with the
same checkpoint (by default ``STORE/_checkpoint``), the ingest goes on where it
stopped.  Every ``--merge-every`` micro-batches the store's small files are merged.
"""

from __future__ import annotations

import argparse
import sys

from pyspark.sql import DataFrame, SparkSession

from roadpulse.sources.messages import MessageBus
from roadpulse.sources.store import Store
from roadpulse.streaming.ingest import start_ingest


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="python -m roadpulse.streaming", description=__doc__.split("\n")[0])
    parser.add_argument("topic")
    parser.add_argument("store")
    parser.add_argument("--checkpoint", help="where the ingest keeps its place (default: STORE/_checkpoint)")
    parser.add_argument("--once", action="store_true", help="ingest what is there, then stop")
    parser.add_argument("--seconds", type=int, default=120, help="time between micro-batches")
    parser.add_argument("--merge-every", type=int, default=30, help="micro-batches between merges of small files")
    parser.add_argument("--kafka", metavar="SERVERS", help="bootstrap servers of the topic")
    args = parser.parse_args(argv)

    spark = SparkSession.builder.appName("roadpulse-ingest").getOrCreate()
    if args.kafka:
        bus = MessageBus(spark, "", "kafka", args.topic, {"kafka.bootstrap.servers": args.kafka})
    else:
        bus = MessageBus(spark, args.topic)

    def merge(store: Store, decoded: DataFrame, epoch_id: int) -> None:
        if epoch_id % args.merge_every == args.merge_every - 1:
            store.compact()

    trigger = {"availableNow": True} if args.once else {"processingTime": f"{args.seconds} seconds"}
    checkpoint = args.checkpoint or f"{args.store.rstrip('/')}/_checkpoint"
    query = start_ingest(bus.read_stream(), Store(spark, args.store), checkpoint, trigger=trigger, after_batch=merge)
    query.awaitTermination()
    return 0


if __name__ == "__main__":
    sys.exit(main())
