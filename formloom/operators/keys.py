"""Check that a form has one row per record, event and instance, and resolve duplicate keys.

All operators here aggregate before the shuffle, so a key that repeats billions of times costs no
more than one that repeats twice.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from formloom.errors import RepeatedKeyError
from formloom.functions.cells import quote_identifier
from formloom.functions.values import null_if_empty
from formloom.names import FORM, INSTRUMENT, get_form_key_columns
from formloom.operators.forms import stack_form_keys, stack_forms
from formloom.operators.joins import BloomFilter, key_hash, split_by_hash
from formloom.operators.tables import create_local_table, pack_scan_groups, union_all
from formloom.plans.forms import Form
from formloom.sources.scratch import materialize, scratch_path


def count_keys(df: DataFrame, groups: DataFrame, key: Sequence[str]) -> DataFrame:
    """Count rows (`n_rows`) and distinct keys (`n_keys`) for each row of `groups`.

    `passed` is true if the two counts are equal.
    """
    group_columns = groups.columns
    key_counts = (
        df.groupBy(*group_columns, *key).count().select(*group_columns, "count")
    )
    return (
        key_counts.unionByName(groups, allowMissingColumns=True)
        .groupBy(*group_columns)
        .agg(
            F.zeroifnull(F.sum("count")).alias("n_rows"),
            F.count("count").alias("n_keys"),
        )
        .withColumn("passed", F.col("n_rows") == F.col("n_keys"))
    )


def audit_keys(
    export: DataFrame, forms: Sequence[Form], key: Sequence[str] | None = None
) -> DataFrame:
    """Return `n_rows`, `n_keys` and `passed` for each form. Key comparison is null-safe."""
    form_names = create_local_table(
        export.sparkSession, [(form.name,) for form in forms], f"{FORM} string"
    )
    return count_keys(
        stack_form_keys(export, forms),
        form_names,
        key or get_form_key_columns(export.columns),
    )


def require_unique_keys(
    export: DataFrame, forms: Sequence[Form], key: Sequence[str] | None = None
) -> None:
    """Raise `RepeatedKeyError`, listing the failing forms, if any form fails `audit_keys`."""
    key = key or get_form_key_columns(export.columns)
    failed = (
        audit_keys(export, forms, key).filter("NOT passed").collect() if forms else []
    )
    duplicate_counts = {row[FORM]: row.n_rows - row.n_keys for row in failed}
    if duplicate_counts:
        ordered_counts = {
            form.name: duplicate_counts[form.name]
            for form in forms
            if form.name in duplicate_counts
        }
        raise RepeatedKeyError(", ".join(key), ordered_counts)


def split_duplicate_candidates(
    export: DataFrame, forms: Sequence[Form], path: str
) -> tuple[DataFrame, DataFrame]:
    """Split the export into rows whose key may be duplicated in some form, and the rest.

    A `BloomFilter` alone is used while the hashes fit its capacity, which preserves column pruning
    downstream. Beyond that, candidate rows are materialized in full; see `split_by_key`.
    """
    key = get_form_key_columns(export.columns)
    hashes = materialize(
        find_duplicate_hashes(export, forms, key).distinct(), f"{path}/repeated"
    )
    if hashes.count() <= BloomFilter.capacity():
        return BloomFilter(hashes, key, f"{path}/sieve").divide(export)
    return split_by_hash(export, key, hashes, path)


def find_duplicate_hashes(
    export: DataFrame, forms: Sequence[Form], key: Sequence[str]
) -> DataFrame:
    """Return the `key_hash` values shared by multiple rows of the same form.

    Each row gets a bitmask of the forms it belongs to, so only a few numbers per row are shuffled.
    A hash is duplicated within a form exactly when the sum of its masks' bit counts exceeds the bit
    count of their bitwise OR. Rows with an empty mask are dropped before the shuffle.
    """

    def build_form_masks(scan_index: int, group: Sequence[Form]) -> DataFrame:
        bits = (
            F.when(form.holds_row(), 1 << i).otherwise(0)
            for i, form in enumerate(group)
        )
        form_mask = sum(bits, F.lit(0).cast("bigint"))
        # Without the explode, Spark would recompute the bitmask for the filter.
        masks = export.select(
            *key, F.explode_outer(F.array(form_mask)).alias("held_by")
        )
        scan = F.lit(scan_index).alias("scan")
        return masks.filter("held_by > 0").select(key_hash(key), scan, "held_by")

    groups = pack_scan_groups(forms, lambda form: max(1, len(form.checks)))
    return (
        union_all(
            build_form_masks(*indexed_group) for indexed_group in enumerate(groups)
        )
        .groupBy("_hash", "scan")
        .agg(F.expr("sum(bit_count(held_by)) > bit_count(bit_or(held_by)) AS repeats"))
        .filter("repeats")
        .select("_hash")
    )


def deduplicate_by_key(df: DataFrame, key: Sequence[str]) -> DataFrame:
    """Return one row per key, with `agreed` true if all the key's rows are identical.

    Rows are identical exactly when their min equals their max, so no group has to be collected.
    """
    value_struct = F.expr(
        f"struct({', '.join(quote_identifier(name) for name in df.columns if name not in key)})"
    )
    min_max = df.groupBy(*key).agg(
        F.min(value_struct).alias("_least"), F.max(value_struct).alias("_greatest")
    )
    return min_max.selectExpr(
        *(
            (
                quote_identifier(name)
                if name in key
                else f"_least.{quote_identifier(name)}"
            )
            for name in df.columns
        ),
        "_least = _greatest AS agreed",
    )


def drop_conflicts(table: DataFrame) -> DataFrame:
    """Deduplicate a form table and drop every key that has conflicting rows."""
    return (
        deduplicate_by_key(table, get_form_key_columns(table.columns))
        .filter("agreed")
        .drop("agreed")
    )


def describe_duplicate_keys(export: DataFrame, forms: Sequence[Form]) -> DataFrame:
    """Report each duplicate form key and the fields in which its rows differ.

    Returns `form`, the key, `n_rows`, `n_instruments` and `differing_fields` (joined by ',').
    """
    key = [FORM, *get_form_key_columns(export.columns)]
    candidates, _ = split_duplicate_candidates(
        export, forms, scratch_path(export.sparkSession, "keys")
    )
    stacked = stack_forms(
        candidates, [replace(form, columns=form.checks) for form in forms]
    )
    instrument = F.col(INSTRUMENT) if INSTRUMENT in export.columns else F.lit(None)
    # Append the instrument as an extra field so that its distinct values are counted too.
    cells = F.arrays_zip(
        F.array_append("names", INSTRUMENT).alias("field"),
        F.concat(F.transform("answers", null_if_empty), F.array(instrument)).alias(
            "answer"
        ),
    )
    field_counts = (
        stacked.select(*key, F.inline(cells))
        .groupBy(*key, "field")
        .agg(
            F.count("*").alias("n_rows"),
            F.count_distinct(F.struct("answer")).alias("n_values"),
        )
        .filter("n_rows > 1")
    )
    is_instrument = F.col("field") == INSTRUMENT
    differing_fields = F.collect_list(
        F.when(~is_instrument & (F.col("n_values") > 1), F.col("field"))
    )
    return field_counts.groupBy(*key).agg(
        F.max("n_rows").alias("n_rows"),
        F.max(F.when(is_instrument, F.col("n_values"))).alias("n_instruments"),
        F.array_join(F.sort_array(differing_fields), ",").alias("differing_fields"),
    )
