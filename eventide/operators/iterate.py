"""Repeating a step over the rows that still need it.

``iterate_until`` is the batch form of a feedback loop: every row gets the
step once, and rows for which ``condition`` still holds get it again, round
after round, until no row needs another one. Finished rows leave the loop
and are kept aside as a written table, so each round works only on the rows
still in it and no round's plan grows with the number of rounds before it.

``spread`` is for steps that make other rows: each round passes on only rows that
no earlier round has seen.

``iterate_values`` is for steps that need nothing but the value itself: all
rounds of a batch of values run inside its task, without a job per round.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventide.session import new_run_folder, ship_python_code

#: Takes an array of whole numbers and gives one entry for each.
ValueStep = Callable[[np.ndarray], np.ndarray]


def iterate_values(values: Column, step: ValueStep, condition: ValueStep) -> Column:
    """``struct(result, rounds)`` for each whole number: ``step`` once, and again while ``condition`` holds.

    Equal values of a batch go through the loop together. Null leaves as null after no round.
    """
    ship_python_code()

    @F.pandas_udf("result long, rounds long")
    def loop(batch: pd.Series) -> pd.DataFrame:
        present = batch.notna().to_numpy()
        starts, place = np.unique(batch[present].to_numpy(np.int64), return_inverse=True)
        results, rounds = starts.copy(), np.zeros(len(starts), np.int64)
        looping = np.arange(len(starts))
        while len(looping):
            results[looping] = step(results[looping])
            rounds[looping] += 1
            looping = looping[condition(results[looping])]
        out = pd.DataFrame({"result": pd.array([None] * len(batch), "Int64"),
                            "rounds": pd.array([0] * len(batch), "Int64")})
        out.loc[present, "result"], out.loc[present, "rounds"] = results[place], rounds[place]
        return out

    return loop(values)


def iterate_until(df: DataFrame, step: Callable[[DataFrame], DataFrame], condition: Column,
                  max_rounds: int | None = None) -> DataFrame:
    """Apply ``step`` to every row at least once, and again while ``condition`` holds.

    Returns every row as it left the loop. The rows still looping are
    written under the shared work folder after each round, which cuts their
    lineage (so a lost executor recomputes one round, not all of them).
    With ``max_rounds`` set, rows still looping after that many rounds fail
    the job rather than being dropped or returned unfinished.
    """
    spark = df.sparkSession
    folder = new_run_folder(spark, "iterate")
    looping = df
    finished = []
    rounds = 0
    while True:
        rounds += 1
        stepped = step(looping)
        path = f"{folder}/round-{rounds:06d}"
        stepped.write.parquet(path)
        stepped = spark.read.parquet(path)
        again = F.coalesce(condition, F.lit(False))
        finished.append(stepped.where(~again))
        looping = stepped.where(again)
        if looping.isEmpty():
            break
        if max_rounds is not None and rounds >= max_rounds:
            raise RuntimeError(f"rows still need the step after {max_rounds} rounds")
    result = finished[0]
    for part in finished[1:]:
        result = result.unionByName(part)
    return result


def spread(first: DataFrame, step: Callable[[DataFrame], DataFrame], keys: Sequence[str]) -> DataFrame:
    """``first``, and all that ``step`` makes of its rows, of the rows made of those, and so on.

    A row counts as seen when an earlier round has its ``keys``, which must not be null; it then goes no
    further, so circles end. Every round reads the last one's rows and writes its own to the shared
    work folder, and the plan stays the same from round to round.
    """
    spark = first.sparkSession
    folder = f"{new_run_folder(spark, 'spread')}/rows"
    number, new = 0, first.dropDuplicates(list(keys))
    while True:
        new.write.parquet(f"{folder}/round={number}")
        latest = spark.read.schema(first.schema).parquet(f"{folder}/round={number}")
        seen = spark.read.schema(first.schema).parquet(folder)
        if latest.isEmpty():
            return seen.select(*first.columns)
        new = step(latest).select(*first.columns).dropDuplicates(list(keys)).join(seen.select(*keys), list(keys), "left_anti")
        new = new.select(*first.columns)
        number += 1
