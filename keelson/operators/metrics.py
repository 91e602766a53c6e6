"""Metrics gathered during a pass that does other work, without a second scan.

``DataFrame.observe`` evaluates aggregate expressions as rows flow through an action. Only
successful task attempts contribute, so retried and speculative tasks do not count twice, and
the values are read only after the action has finished.

A :class:`Measure` is for what no aggregate expression can state: the caller's own functions collect
it row by row while a store is written.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass, replace
from functools import partial, reduce
from typing import Any

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Observation

from keelson.session import new_output_folder
from keelson.sources import sinks


def write_observed(
    df: DataFrame,
    metrics: dict[str, Column],
    path: str,
    fmt: str = "parquet",
    mode: str = "errorifexists",
) -> dict[str, object]:
    """Write ``df`` to ``path`` and return the metrics computed in that same pass."""
    observation = Observation()
    observed = df.observe(observation, *[expr.alias(name) for name, expr in metrics.items()])
    observed.write.format(fmt).mode(mode).save(path)
    return observation.get


@dataclass(frozen=True)
class Measure:
    """``empty()`` makes a state, ``add(state, row)`` and ``merge(state, state)`` return one.

    Rows are dictionaries. Neither their order nor their grouping may matter. A state should stay
    small, as that of every partition is sent to the driver.
    """

    empty: Callable[[], Any]
    add: Callable[[Any, dict], Any]
    merge: Callable[[Any, Any], Any]


class _Measured:
    """A connection whose receipt also holds the state of the rows that it took."""

    def __init__(self, store: sinks.Store, measure: Measure) -> None:
        self.inner, self.measure, self.state = store.connect(), measure, measure.empty()

    def send(self, batch: pa.RecordBatch) -> None:
        self.inner.send(batch)
        self.state = reduce(self.measure.add, batch.to_pylist(), self.state)

    def commit(self) -> tuple[object, Any]:
        return self.inner.commit(), self.state

    def close(self) -> None:
        self.inner.close()


def _publish(store: sinks.Store, measure: Measure, result: str, receipts: list[tuple[object, Any]]) -> None:
    store.publish([receipt for receipt, _ in receipts])
    sinks.save_object(result, reduce(measure.merge, (state for _, state in receipts), measure.empty()))


def write_measured(df: DataFrame, store: sinks.Store, measure: Measure) -> Any:
    """Send ``df`` to ``store`` and return the measure over exactly the rows that it shows.

    States travel with the receipts of a partition's successful attempt, so retried and speculative
    tasks count once.
    """
    # The last step of a write runs in a process of its own, which leaves the result in a file.
    result = sinks.full_uri(df.sparkSession, new_output_folder(df.sparkSession, "measure"))
    measured = replace(
        store,
        connect=partial(_Measured, store, measure),
        publish=partial(_publish, store, measure, result),
        discard=lambda receipts: store.discard([receipt for receipt, _ in receipts]),
    )
    sinks.send_partitions(df, measured)
    return sinks.load_object(result)
