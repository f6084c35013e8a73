"""Incrementally parsed form submissions, partitioned by processing month, so nightly runs parse only new data.

Only files whose name, size or modification time changed are read, and changes are detected per form. A form
re-exported with appended rows needs only a checksum and parsing of the new rows. If existing rows were edited
or deleted, the form's rows in those files are reparsed and replace the stored ones.

Each form's date format is inferred from votes over all its rows. The vote counts are additive, so they are stored
in the table metadata. All forms are reparsed if an inferred format changes, if the settings change, or if an
unchanged file's row id range overlaps that of an edited file. The result therefore always matches a full parse.
"""

from collections.abc import Iterable, Mapping
from datetime import datetime
from itertools import chain, starmap
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetspark.config import Settings
from fleetspark.functions.text import any_of
from fleetspark.operators.keyed import union_by_name
from fleetspark.operators.lineage import materialize
from fleetspark.operators.parallel import repartition_if_small
from fleetspark.plans import intake
from fleetspark.sources.derived import FILE, SourceFileTracker, hash_settings
from fleetspark.sources.layouts import by_month, month_partition_filter
from fleetspark.sources.warehouse import Warehouse

SUBMISSIONS_TABLE = "intake_submissions"

# Raw timestamp strings, stored so that an outdated row's date-format votes can be subtracted.
_TYPED_TIMES = "_typed_times"


class _Run(NamedTuple):
    """A range of row ids in one form, with an order-independent checksum of its rows."""

    form: str
    first: int
    last: int
    digest: int

    def overlaps(self, other: "_Run") -> bool:
        return (
            self.form == other.form
            and self.first <= other.last
            and other.first <= self.last
        )


class ParsedSubmissions:
    """Parses new and changed submissions on construction. Nothing is written to the warehouse until ``save``.

    The table metadata (its label) holds each source file's fingerprint and, under ``runs``, one row range per form.
    """

    def __init__(self, warehouse: Warehouse, settings: Settings):
        self._table = warehouse.table(SUBMISSIONS_TABLE, by_month("processing_at"))
        self._settings = settings
        self._new, self._outdated = None, []
        metadata = self._table.label() or {}
        settings_hash = hash_settings(settings, _Run._fields)
        self._continues = metadata.get("recipe") == settings_hash
        tracker = SourceFileTracker(
            [warehouse.table("intake_forms")],
            metadata["files"] if self._continues else {},
        )
        self._label = {"recipe": settings_hash, "files": tracker.stamps}
        if self._continues and (tracker.new or tracker.gone):
            self._continues = tracker.few_changed and self._parse_changes(
                tracker, metadata
            )
        if not self._continues:
            (forms_df,) = tracker.read(only_new=False)
            self._parse(forms_df, self._survey(forms_df, F.lit(False))[0])

    def newly_parsed(self) -> int:
        return 0 if self._new is None else self._new.count()

    def due_between(self, start: datetime | None, end: datetime | None) -> DataFrame:
        submissions_df = (
            self._updated(self._table.read(month_partition_filter(start, end)))
            if self._continues
            else self._new
        )
        return intake.due_between(submissions_df.drop(_TYPED_TIMES), start, end)

    def save(self) -> None:
        """Write the parsed rows. Incremental runs rewrite only the partitions with outdated or reparsed rows."""
        if not self._continues:
            self._table.replace(self._new, self._label)
        elif self._outdated:
            self._table.rewrite_around(
                union_by_name([self._outdated_rows(), self._new]),
                self._updated,
                self._label,
            )
        elif self._new is not None:
            self._table.append(self._new, self._label)

    def _parse_changes(self, tracker: SourceFileTracker, metadata: dict) -> bool:
        """Parse new files, skipping rows unchanged from replaced files. Return False if a full parse is needed."""
        (forms_df,), retained_runs = tracker.read(only_new=True), dict(metadata["runs"])
        replaced_runs = _merge_runs_by_form(
            _Run(*run)
            for file_name in tracker.gone
            for run in retained_runs.pop(file_name, ())
        )
        new_runs, reexported_runs = self._survey(
            forms_df, self._within(replaced_runs, "source")
        )
        self._outdated = sorted(replaced_runs - reexported_runs)
        if any(
            run.overlaps(outdated_run)
            for run in starmap(_Run, chain(*retained_runs.values()))
            for outdated_run in self._outdated
        ):
            return False

        votes = metadata["votes"]
        if self._outdated:
            raw_times_df = self._outdated_rows().select(
                "data_source", f"{_TYPED_TIMES}.*"
            )
            votes = intake.count_date_votes(
                raw_times_df, self._settings, votes, weight=-1
            )
        self._parse(
            forms_df.filter(~self._within(replaced_runs & reexported_runs, "source")),
            retained_runs | new_runs,
            votes,
        )
        return intake.month_first_from_votes(
            self._label["votes"]
        ) == intake.month_first_from_votes(metadata["votes"])

    def _parse(
        self,
        forms_df: DataFrame,
        runs: Mapping[str, list],
        prior_votes: intake.DateVotes | None = None,
    ) -> None:
        harmonized_df = materialize(
            intake.harmonize(repartition_if_small(forms_df.drop(FILE)), self._settings)
        )
        votes = intake.count_date_votes(harmonized_df, self._settings, prior_votes)
        with_raw_times_df = harmonized_df.withColumn(
            _TYPED_TIMES, F.struct(*intake.TIME_FIELDS)
        )
        self._new = intake.with_timestamps(
            with_raw_times_df, intake.month_first_from_votes(votes), self._settings
        )
        self._label |= {"runs": runs, "votes": votes}

    def _survey(
        self, forms_df: DataFrame, is_old: Column
    ) -> tuple[dict[str, list[_Run]], set[_Run]]:
        """Return the row ranges of each non-empty file, and one merged range per form for the ``is_old`` rows."""
        row_hash = F.xxhash64(F.to_json(F.struct(forms_df.drop(FILE).columns)))
        grouped = forms_df.groupBy(
            FILE, is_old.alias("is_old"), self._form("source").alias("form")
        )
        runs_by_file, old_runs = {}, []
        for file_name, is_old_run, *run in grouped.agg(
            F.min(_row_position()), F.max(_row_position()), F.bit_xor(row_hash)
        ).collect():
            runs_by_file.setdefault(file_name, []).append(_Run(*run))
            if is_old_run:
                old_runs.append(_Run(*run))
        return {
            file_name: sorted(_merge_runs_by_form(runs))
            for file_name, runs in runs_by_file.items()
        }, _merge_runs_by_form(old_runs)

    def _outdated_rows(self) -> DataFrame:
        return self._table.read().filter(self._within(self._outdated, "data_source"))

    def _updated(self, existing_df: DataFrame) -> DataFrame:
        valid_df = existing_df.filter(~self._within(self._outdated, "data_source"))
        return valid_df if self._new is None else union_by_name([valid_df, self._new])

    def _within(self, runs: Iterable[_Run], source_col: str) -> Column:
        return any_of(
            (self._form(source_col) == run.form)
            & _row_position().between(run.first, run.last)
            for run in runs
        )

    def _form(self, source_col: str) -> Column:
        """Return the form name. Unconfigured sources share one name, which bounds the number of ranges per file."""
        return F.when(
            F.col(source_col).isin(*self._settings.forms), F.col(source_col)
        ).otherwise("")


def _row_position() -> Column:
    return F.zeroifnull("row_id")


def _merge_runs_by_form(runs: Iterable[_Run]) -> set[_Run]:
    """Merge the row ranges into one per form, combining their checksums with XOR."""
    merged_by_form = {}
    for form, first, last, digest in runs:
        current = merged_by_form.get(form, _Run(form, first, last, 0))
        merged_by_form[form] = _Run(
            form,
            min(first, current.first),
            max(last, current.last),
            digest ^ current.digest,
        )
    return set(merged_by_form.values())
