"""Route a change feed into one change table per form."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from formloom.operators.changes import is_delete
from formloom.operators.forms import split_forms
from formloom.operators.tables import select_columns
from formloom.plans.forms import Form, used_columns
from formloom.plans.layout import FORM_PREFIX, dataset_path
from formloom.session import run_concurrently
from formloom.sources.scratch import materialize, scratch_folder
from formloom.streaming.sinks import (
    BATCH,
    BatchTable,
    deduplicate_stream,
    start_foreach_batch,
)


class FormRouter:
    """Appends each upsert in a change feed to the table of every matching form.

    Changes are deduplicated no matter how late they are redelivered. This requires one state entry
    per change ID, stored on disk and evenly partitioned by that ID.
    """

    def __init__(self, changes: DataFrame, forms: Sequence[Form], out_dir: str):
        self._changes = changes
        self._forms = forms
        self._tables = {
            name: BatchTable(
                changes.sparkSession,
                dataset_path(out_dir, FORM_PREFIX + name),
                df.schema,
            )
            for name, df in self._split(changes).items()
        }

    def start(
        self, checkpoint_dir: str, trigger: Mapping | None = None
    ) -> StreamingQuery:
        columns = ["change_id", *used_columns(self._forms, self._changes.columns)]
        upserts_df = select_columns(self._changes.filter(~is_delete()), columns)
        deduplicated_df = deduplicate_stream(upserts_df, ["change_id"])
        return start_foreach_batch(
            deduplicated_df, self._route, checkpoint_dir, trigger, "update"
        )

    def read(self) -> dict[str, DataFrame]:
        """Return each form's changes so far: `change_id` followed by the form table's columns."""
        return {name: table.read().drop(BATCH) for name, table in self._tables.items()}

    def _split(self, changes: DataFrame) -> dict[str, DataFrame]:
        return split_forms(changes, self._forms, keep=["change_id"])

    def _route(self, batch_df: DataFrame, batch_id: int) -> None:
        spark = batch_df.sparkSession
        # Materialize the batch so the stateful step runs once and each form reads only its columns.
        with scratch_folder(spark, "route") as scratch_dir:
            form_dfs = self._split(materialize(batch_df, f"{scratch_dir}/batch"))
            tables = self._tables.items()
            run_concurrently(
                spark,
                [partial(table.append, form_dfs[n], batch_id) for n, table in tables],
            )
