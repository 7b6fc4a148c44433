"""Compute one period of an earliest-deadline-first (EDF) schedule in parallel Spark tasks.

Streams of equal weight share release times and deadlines, so they form a tier that is served
round-robin and tracked with a single counter. A period of p slots has fewer than sqrt(2p) tiers,
regardless of the number of streams.

The period is split into spans, and each is first simulated with no backlog from earlier spans.
Backlogged blocks can only displace those with the latest deadlines, so the exact counts at the end
of a span can be derived from those at its start. All spans are then scheduled in parallel.
"""

from __future__ import annotations

import heapq
from collections import deque
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fieldsieve.operators.scale import map_rows
from fieldsieve.session import get_partition_count

SPAN_SLOTS = 1 << 16


@dataclass(frozen=True)
class _Tiers:
    """Weight and stream count of each tier. `served` lists count the blocks scheduled per tier."""

    weights: list[int]
    streams: list[int]
    period: int

    def deadline(self, tier: int, turn: int) -> int:
        return -(-(turn + 1) * self.period // self.weights[tier])

    def serve(
        self, served: list[int], now: int, stop: int
    ) -> Iterator[tuple[int, ...]]:
        """Yield (tier, first stream, length, turn, first slot) per run, updating `served`."""

        def next_release(tier: int) -> tuple[int, int]:
            return (
                served[tier] // self.streams[tier] * self.period // self.weights[tier],
                tier,
            )

        waiting = sorted(map(next_release, range(len(served))))
        ready = []
        while now < stop:
            while waiting and waiting[0][0] <= now:
                _, tier = heapq.heappop(waiting)
                turn = served[tier] // self.streams[tier]
                heapq.heappush(ready, (self.deadline(tier, turn), tier))
            length = (min(waiting[0][0], stop) if waiting else stop) - now
            if ready:
                _, tier = ready[0]
                turn, stream = divmod(served[tier], self.streams[tier])
                length = min(length, self.streams[tier] - stream)
                yield tier, stream, length, turn, now
                served[tier] += length
                if stream + length == self.streams[tier]:
                    heapq.heappop(ready)
                    heapq.heappush(waiting, next_release(tier))
            now += length

    def served_alone(self, start: int, stop: int) -> list[int]:
        """Return the per-tier counts at `stop`, assuming no backlog at `start`."""
        served = [
            -(-start * w // self.period) * n for w, n in zip(self.weights, self.streams)
        ]
        deque(self.serve(served, start, stop), maxlen=0)
        return served

    def settled(
        self, start_counts: list[int], isolated_counts: list[int], stop: int
    ) -> list[int]:
        """Return the exact counts at `stop`, correcting a span's `isolated_counts` for backlog."""
        served = list(isolated_counts)
        excess = sum(isolated_counts) - stop
        turns_due = [stop * weight // self.period for weight in self.weights]
        deadlines = (
            (self.deadline(tier, turn), tier) for tier, turn in enumerate(turns_due)
        )
        for _, tier in sorted(deadlines, reverse=True):
            min_served = max(start_counts[tier], turns_due[tier] * self.streams[tier])
            displaced = min(excess, served[tier] - min_served)
            served[tier] -= displaced
            excess -= displaced
        return served


def period_slots(lanes: DataFrame, span_slots: int = SPAN_SLOTS) -> DataFrame:
    """Assign a `slot` to each `turn` of each `lane`, over a period of sum(`weight`) slots.

    Lanes must be numbered consecutively in weight order. Deadline ties go to the lower lane.
    `span_slots` controls parallelism and does not affect the result.
    """
    spark = lanes.sparkSession
    tiers_df = (
        lanes.filter("weight > 0").groupBy("weight").agg(F.count("*"), F.min("lane"))
    )
    tier_rows = sorted(tiers_df.collect())
    weights, streams, first_lanes = (
        [row[index] for row in tier_rows] for index in range(3)
    )
    tiers = _Tiers(weights, streams, sum(w * n for w, n in zip(weights, streams)))
    num_spans = min(tiers.period // span_slots + 1, get_partition_count(spark))
    spans = list(pairwise(tiers.period * n // num_spans for n in range(num_spans + 1)))

    def simulate_spans(rows: Iterator[dict]) -> Iterator[dict]:
        return (row | {"served": tiers.served_alone(*spans[row["id"]])} for row in rows)

    def schedule_spans(rows: Iterator[dict]) -> Iterator[dict]:
        for row in rows:
            for tier, stream, length, turn, slot in tiers.serve(
                row["served"], *spans[row["id"]]
            ):
                lane = first_lanes[tier] + stream
                yield {"lane": lane, "length": length, "turn": turn, "slot": slot}

    start_counts = [[0] * len(weights)]
    if num_spans > 1:
        span_ids_df = spark.range(num_spans - 1, numPartitions=num_spans - 1)
        simulated_df = map_rows(
            span_ids_df, simulate_spans, "id long, served array<long>"
        )
        for span_id, isolated_counts in sorted(simulated_df.collect()):
            start_counts.append(
                tiers.settled(start_counts[-1], isolated_counts, spans[span_id][1])
            )

    states = pa.table(
        {"id": range(num_spans), "served": pa.array(start_counts, pa.list_(pa.int64()))}
    )
    states_df = spark.createDataFrame(states).repartitionByRange(num_spans, "id")
    runs_df = map_rows(
        states_df, schedule_spans, "lane long, length long, turn long, slot long"
    )
    steps_df = runs_df.withColumn(
        "step", F.explode(F.sequence(F.lit(0), F.col("length") - 1))
    )
    return steps_df.selectExpr("lane + step AS lane", "turn", "slot + step AS slot")
