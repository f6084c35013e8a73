"""Compute a running value that, at each row, either resets to the row's reading or increases by its gain.

Whether a reading is accepted depends on the previous result, which no window function can express.
All other logic is precomputed as ranges of previous values for which the reading is accepted. The steps
of each slice (a bounded number) are then collected and folded using only comparisons and additions, and
the results are joined back to the input rows. The fold's memory use is independent of the input row width.

Slices of a hot key are processed in parallel by speculative execution, although each depends on the previous
slice's result. A slice almost always either accepts a reading and ends as it would with no initial value, or
accepts none and just sums its gains. Both guesses are evaluated for all slices at once, then retried from the
first wrong guess until the whole chain is verified, so the result is exact. Guesses and their outcomes stay in
a DataFrame with one row per slice; the driver only checks whether any guess has yet to be evaluated.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetspark.operators.keyed import lookup
from fleetspark.operators.lineage import materialize
from fleetspark.operators.ordered import SLICE_COLUMN, KeyedOrder

_MAX_LONG = 2**63 - 1
# A prefix scan copies its accumulator array at every step, so scans run in chunks of this many rows.
_CHUNK_ROWS = 128
# State per hot slice: exit value with no initial value, summed gains, and the evaluated entry values with their exits.
_OUTCOME_COLUMNS = (SLICE_COLUMN, "_name", "_fresh", "_gains", "_tried", "_exits")


@dataclass(frozen=True)
class RecurrenceStep:
    """The update one row applies to the running value. Readings and gains are non-negative integers.

    The ``reading`` is accepted if the previous value is null, below ``take_below``, above ``take_above``,
    or between ``take_from`` and the reading. Null bounds are ignored. Otherwise the value increases
    by ``gain``, plus 0.5 (rounded half to even) where ``half`` is true.
    """

    reading: Column
    gain: Column
    half: Column | None = None
    take_below: Column | None = None
    take_from: Column | None = None
    take_above: Column | None = None

    def packed(self) -> Column:
        defaults = {
            "gain": 0,
            "half": False,
            "take_below": 0,
            "take_from": -1,
            "take_above": _MAX_LONG,
        }
        fields = [
            F.ifnull(F.lit(getattr(self, name)), F.lit(default)).alias(name)
            for name, default in defaults.items()
        ]
        return F.struct(self.reading.alias("reading"), *fields)


def compute_recurrence(
    rows: DataFrame,
    order: KeyedOrder,
    shared_columns: Sequence[str] = (),
    **passes: RecurrenceStep
) -> DataFrame:
    """Add one running-value column per pass.

    The first pass may reference any column. Later passes may reference earlier results, the columns of ``order`` and
    ``shared_columns``. Input that fits in one slice carries all its columns through the fold, which avoids the join.
    """
    rows = order.partition(rows)
    if order.fits_one_slice:
        return _fold_passes(
            rows, order, rows.drop(*order.slice_keys).columns, passes
        ).drop(SLICE_COLUMN)
    rows = materialize(rows)
    values = _fold_passes(
        rows, order, [*order.columns, *shared_columns], passes
    ).select(*order.ids, *passes)
    return lookup(rows.drop(SLICE_COLUMN), values, order.ids, nulls_match=True)


def _fold_passes(
    rows: DataFrame,
    order: KeyedOrder,
    passthrough_columns: Sequence[str],
    passes: Mapping[str, RecurrenceStep],
) -> DataFrame:
    hot_slice_id = F.when(order.is_hot, F.to_json(F.struct(*order.slice_keys)))
    for pass_index, (result, step) in enumerate(passes.items()):
        payload = F.struct(*passthrough_columns, *list(passes)[:pass_index])
        collected = F.collect_list(
            F.struct(order.position, step.packed().alias("step"), payload.alias("row"))
        )
        slices = (
            rows.groupBy(*order.slice_keys)
            .agg(F.sort_array(collected).alias("_rows"))
            .withColumn("_name", hot_slice_id)
        )
        if order.has_hot_keys:
            slices = materialize(slices)
            entries = _compute_entry_values(slices.filter(F.isnotnull("_name")), order)
            slices = slices.join(F.broadcast(entries), "_name", "left")
        else:
            slices = slices.withColumn("_entry", F.lit(None).cast("long"))
        rows = _explode_slices(slices, order, result)
    return rows


def _apply_step(value: Column, step: Column, takes: Column | bool = True) -> Column:
    in_range = (step.take_from >= 0) & value.between(step.take_from, step.reading)
    is_accepted = (
        value.isNull()
        | (value < step.take_below)
        | (value > step.take_above)
        | in_range
    )
    incremented = F.try_add(value, step.gain)
    rounded = F.when(step.half, F.try_add(incremented, incremented % 2)).otherwise(
        incremented
    )
    return F.when(is_accepted & takes, step.reading).otherwise(
        F.ifnull(rounded, F.lit(_MAX_LONG))
    )


def _prefix_scan(
    items: Column, first: Column, step_fn: Callable[[Column, Column], Column]
) -> Column:
    """Return an array of ``first`` followed by the accumulated value after each item."""
    return F.aggregate(
        items,
        F.array(first),
        lambda acc, item: F.concat(acc, F.array(step_fn(F.element_at(acc, -1), item))),
    )


def _explode_slices(slices: DataFrame, order: KeyedOrder, result: str) -> DataFrame:
    """Explode slices into rows with running values: compute each chunk's entry value, then scan within the chunk."""

    def apply_row(value: Column, row: Column) -> Column:
        return _apply_step(value, row.step)

    def get_chunk(start: Column) -> Column:
        indices = F.sequence(start, F.least(start + _CHUNK_ROWS, F.size("_rows")) - 1)
        return F.transform(indices, lambda index: F.get("_rows", index))

    chunks = F.transform(
        F.sequence(F.lit(0), F.size("_rows") - 1, F.lit(_CHUNK_ROWS)), get_chunk
    )
    leading_chunks = F.slice("_chunks", 1, F.size("_chunks") - 1)
    entries = _prefix_scan(
        leading_chunks,
        F.col("_entry"),
        lambda value, chunk: F.aggregate(chunk, value, apply_row),
    )
    chunks_with_entries = F.zip_with(
        "_chunks",
        entries,
        lambda rows, entry: F.struct(rows.alias("_rows"), entry.alias("_entry")),
    )
    chunked = slices.withColumn("_chunks", chunks).select(
        *order.slice_keys, F.inline_outer(chunks_with_entries)
    )
    scanned = chunked.withColumn(
        "_values", _prefix_scan(F.col("_rows"), F.col("_entry"), apply_row)
    )
    exploded = scanned.select(
        *order.slice_keys,
        "_values",
        F.posexplode_outer("_rows.row").alias("_place", "_row")
    )
    return exploded.select(
        *order.slice_keys, "_row.*", F.get("_values", F.col("_place") + 1).alias(result)
    )


def _compute_entry_values(hot: DataFrame, order: KeyedOrder) -> DataFrame:
    """Return the initial ``_entry`` value of each hot-key slice. The result is small enough to broadcast."""
    # Rounding half to even depends on parity, so sum the gains from both an even and an odd initial value.
    gains = F.array(
        *(_exit_value(F.lit(parity), takes=False) - parity for parity in (0, 1))
    )
    empty_array = F.array().cast("array<long>")
    outcomes = hot.withColumns(
        {
            "_fresh": _exit_value(F.lit(None)),
            "_gains": gains,
            "_tried": empty_array,
            "_exits": empty_array,
        }
    )
    while True:
        guesses = materialize(_guess_entries(outcomes, order))
        if guesses.filter(F.size("_untried") > 0).isEmpty():
            return guesses.select("_name", F.col("_entries")[0].alias("_entry"))
        outcomes = _try_entries(hot, guesses)


def _exit_value(entry: Column, takes: bool = True) -> Column:
    """Return a slice's final value when folded from ``entry``, ignoring its readings if ``takes`` is false."""
    return F.aggregate(
        "_rows.step",
        entry.cast("long"),
        lambda value, step: _apply_step(value, step, takes),
    )


def _guess_entries(outcomes: DataFrame, order: KeyedOrder) -> DataFrame:
    """Scan each key's slices to guess two ``_entries`` per slice, listing unevaluated ones in ``_untried``.

    Where a slice's exit value is unknown, the first guess assumes no initial value and the second adds its summed gains.
    """

    def next_entries(entries: Column, outcome: Column) -> Column:
        def resolve_exit(entry: Column, guess: Column) -> Column:
            index = F.array_position(outcome["_tried"], entry).cast("int") - 1
            return (
                F.when(entry.isNull(), outcome["_fresh"])
                .when(index >= 0, outcome["_exits"][index])
                .otherwise(guess)
            )

        gains_only_exit = F.try_add(
            entries[1], F.get(outcome["_gains"], (entries[1] % 2).cast("int"))
        )
        return F.array(
            resolve_exit(entries[0], outcome["_fresh"]),
            resolve_exit(entries[1], F.ifnull(gains_only_exit, F.lit(_MAX_LONG))),
        )

    chains = outcomes.groupBy(*order.keys).agg(
        F.sort_array(F.collect_list(F.struct(*_OUTCOME_COLUMNS))).alias("_chain")
    )
    null_entry = F.lit(None).cast("long")
    entries = F.slice(
        _prefix_scan(F.col("_chain"), F.array(null_entry, null_entry), next_entries),
        1,
        F.size("_chain"),
    )
    outcomes_with_entries = F.zip_with(
        "_chain",
        entries,
        lambda outcome, entry_pair: outcome.withField("_entries", entry_pair),
    )
    slices = chains.select(*order.keys, F.inline_outer(outcomes_with_entries))
    return slices.withColumn(
        "_untried", F.array_except(F.array_compact("_entries"), "_tried")
    )


def _try_entries(hot: DataFrame, guesses: DataFrame) -> DataFrame:
    """Run one iteration: fold every slice from each of its unevaluated entry values."""
    exits = F.concat(
        "_exits", F.transform("_untried", lambda entry: _exit_value(entry))
    )
    slices = hot.select("_name", "_rows").join(F.broadcast(guesses), "_name")
    return slices.withColumns(
        {"_tried": F.concat("_tried", "_untried"), "_exits": exits}
    )
