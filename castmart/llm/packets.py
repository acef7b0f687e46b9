"""Group billions of small items without the overhead of one Spark row per item.

Items with the same destination are packed into arrays in a single row. This is only efficient when
a task has many items per destination, so a very large number of groups is handled by a multi-stage
shuffle with bounded fan-out at each stage, as in a radix sort.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import partial
from itertools import count
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame

from castmart.llm.arrays import to_list_array, find_runs
from castmart.llm.batches import map_groups

MAX_FAN_OUT = 4_096

# Applies a function to record batches and returns a DataFrame with the given schema.
Step = Callable[[Callable[[pa.RecordBatch], Sequence], str], DataFrame]
# Parallel arrays holding the group, owner and value of each item.
Items = Sequence[np.ndarray]


def shuffle_by_group(
    step: Step,
    produce: Callable[[pa.RecordBatch], Items],
    n_groups: int,
    value_type: str,
) -> Step:
    """Run ``produce`` through ``step``, shuffle its items, and return a step over the groups.

    Groups are numbered from 0 and should be similar in size. ``unpack`` returns a group's items.
    """
    schema = "branch long, lane long, groups array<int>, owners array<long>"
    schema += f", values array<{value_type}>"
    n_stages = next(
        n_stages for n_stages in count(1) if MAX_FAN_OUT**n_stages >= n_groups
    )
    fan_out = ceil(n_groups ** (1 / n_stages))
    for remaining_stages in reversed(range(n_stages)):
        packets = step(partial(_pack, produce, fan_out**remaining_stages), schema)
        step = partial(map_groups, packets, ["branch", "lane"])
        produce = unpack
    return step


def unpack(packets: pa.RecordBatch) -> Items:
    return [
        packets[name].flatten().to_numpy() for name in ("groups", "owners", "values")
    ]


def _pack(
    produce: Callable[[pa.RecordBatch], Items], width: int, rows: pa.RecordBatch
) -> list:
    """Pack one row per bucket of ``width`` groups, salted ``width`` ways to spread the load."""
    groups, owners, values = produce(rows)
    buckets = groups // width
    order = np.argsort((buckets % 2**16).astype(np.uint16), kind="stable")
    bucket_ids, offsets = find_runs(buckets[order])
    salts = np.full(len(bucket_ids), _origin(rows) % width)
    return [
        bucket_ids,
        salts,
        *(to_list_array(offsets, array[order]) for array in (groups, owners, values)),
    ]


def _origin(rows: pa.RecordBatch) -> int:
    """Return a source id for the batch that is stable across task retries and row orderings."""
    if "lane" in rows.schema.names:
        return rows["branch"][0].as_py() + rows["lane"][0].as_py()
    return TaskContext.get().partitionId()
