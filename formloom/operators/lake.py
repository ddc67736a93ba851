"""Catalog a data lake and resolve load requests from a listing of its files.

A listing has `file_path`, `size_bytes` and `modified_at`. The first segment of a path is the
workspace, which contains release folders and, under `DM`, snapshots. Load requests have
`request_id`, `workspace`, `cohort`, `dt` and `recompile`.

The listing is always aggregated to one row per join key before it is joined to the requests. This
avoids a many-to-many join for workspaces with many files and many requests.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from formloom.functions.cells import (
    evaluate_once,
    string_array_literal,
    string_map_literal,
)
from formloom.functions.values import full_match
from formloom.operators.joins import join_by_key
from formloom.plans.cohorts import COHORT_BY_ALIAS, COHORTS
from formloom.plans.layout import (
    DATASET_SUFFIX,
    DATE_PATTERN,
    DEFAULT_STUDY,
    EXTENSIONS,
    FORM_PREFIX,
    MARKER,
    ROLES,
    SNAPSHOT_AREA,
    release_prefix,
    role_patterns,
)
from formloom.sources.scratch import materialize, scratch_path

_COHORT_NAMES = [cohort.name for cohort in COHORTS]
_ANY_COHORT = "|".join(_COHORT_NAMES)
# Capture groups: the cohort, the separator ('/' or '_'), and the date.
_SNAPSHOT_FOLDER = rf"\A[^/]*/{SNAPSHOT_AREA}/(?:({_ANY_COHORT})([/_]))?([0-9]+)"
_COHORT_FOLDER = rf"\A[^/]*/{SNAPSHOT_AREA}/({_ANY_COHORT})/"
_MONTH_IN_NAME = r"(?=([0-9]{4}\.?[0-9]{2}))"


def has_role(role: str, study: str = DEFAULT_STUDY) -> Column:
    """Check whether `file_path` matches `role`: 'dictionary', 'event_map' or 'export'."""
    path = F.col("file_path")
    name_matches = full_match(
        F.substring_index(path, "/", -1), role_patterns(study)[role]
    )
    return path.endswith(EXTENSIONS[role]) & name_matches


def delivery_path() -> Column:
    """Return the first two segments of `file_path`, or null if it has fewer than three."""
    return F.nullif(F.substring_index("file_path", "/", 2), F.col("file_path"))


def release_cohort(release_path: Column, study: str = DEFAULT_STUDY) -> Column:
    """Return the cohort of a release folder, or null if the path is not a release folder."""
    folder = F.substring_index(release_path, "/", -1)
    return F.coalesce(
        *(
            F.when(folder.startswith(release_prefix(name, study)), name)
            for name in _COHORT_NAMES
        )
    )


def _workspace() -> Column:
    return F.substring_index("file_path", "/", 1).alias("workspace")


def _aggregate_files_by_role(files: DataFrame, study: str) -> DataFrame:
    """Aggregate files by role per release folder and per workspace (where `folder` is null)."""
    folder = F.col("folder")
    tagged = (
        files.filter(F.col("file_path").contains("/"))
        .select("file_path", _workspace(), delivery_path().alias("folder"))
        .withColumn("folder", F.when(release_cohort(folder, study).isNotNull(), folder))
        .withColumn("in_folder", folder.isNotNull())
    )
    path_by_role = {
        role: F.when(has_role(role, study), F.col("file_path")) for role in ROLES
    }
    count_columns = ("n_dictionaries", "n_event_maps", "n_exports")
    return (
        tagged.groupingSets(
            [["workspace", "folder"], ["workspace"]], "workspace", "folder"
        )
        .agg(
            F.grouping("folder").cast("boolean").alias("is_workspace"),
            F.bool_or("in_folder").alias("has_folders"),
            *(
                F.count(path_by_role[role]).alias(name)
                for role, name in zip(ROLES, count_columns, strict=True)
            ),
            *(F.min(path_by_role[role]).alias(f"{role}_path") for role in ROLES),
        )
        .filter(F.col("is_workspace") | folder.isNotNull())
        .withColumn("is_complete", F.least(*count_columns) > 0)
    )


def catalog_releases(files: DataFrame, study: str = DEFAULT_STUDY) -> DataFrame:
    """List each `release_path` with its file count and minimum path per role, and `is_complete`.

    A workspace without release folders is treated as a single release.
    """
    releases = _aggregate_files_by_role(files, study).filter(
        "NOT (is_workspace AND has_folders)"
    )
    return releases.select(
        F.coalesce("folder", "workspace").alias("release_path"), "*"
    ).drop("workspace", "folder", "is_workspace", "has_folders")


def _with_canonical_cohort(requests: DataFrame) -> DataFrame:
    name_by_alias = string_map_literal(
        {alias: cohort.name for alias, cohort in COHORT_BY_ALIAS.items()}
    )
    return requests.withColumn(
        "cohort", F.try_element_at(name_by_alias, F.lower("cohort"))
    )


def _with_release(requests: DataFrame, folders: DataFrame, study: str) -> DataFrame:
    """Add `release`, the chosen row of `folders` as a struct, and `is_fallback`.

    `folders` has one row per folder, with the path in its first column, `folder`.
    """
    folder_name = F.substring_index("folder", "/", -1)
    months = F.regexp_extract_all(folder_name, F.lit(_MONTH_IN_NAME), 1)
    candidates = folders.select(
        F.substring_index("folder", "/", 1).alias("workspace"),
        release_cohort(F.col("folder"), study).alias("cohort"),
        F.explode_outer(F.transform(months, lambda m: F.translate(m, ".", ""))).alias(
            "month"
        ),
        F.struct(*folders.columns).alias("offer"),
    ).filter(F.col("cohort").isNotNull())
    join_key = ["workspace", "cohort"]
    by_month = candidates.filter(F.col("month").isNotNull()).groupBy(*join_key, "month")
    resolved = requests.withColumn("month", F.substring("dt", 1, 6))
    resolved = join_by_key(
        resolved, by_month.agg(F.max("offer").alias("match")), [*join_key, "month"]
    )
    resolved = join_by_key(
        resolved,
        candidates.groupBy(*join_key).agg(F.max("offer").alias("last")),
        join_key,
    )
    return resolved.withColumns(
        {"release": F.coalesce("match", "last"), "is_fallback": F.col("match").isNull()}
    )


def choose_releases(
    requests: DataFrame, files: DataFrame, study: str = DEFAULT_STUDY
) -> DataFrame:
    """Resolve the `release_folder` for each request with a known cohort and a valid date.

    Selects the last folder by name that contains the requested month, falling back to the cohort's
    last folder. `is_fallback` then warns that data from another month would be published under the
    requested date. A null `release_folder` means the workspace itself.
    """
    valid_requests = _with_canonical_cohort(requests).filter(
        F.col("cohort").isNotNull() & full_match("dt", DATE_PATTERN)
    )
    folders = files.select(delivery_path().alias("folder")).distinct()
    return _with_release(valid_requests, folders, study).select(
        "request_id",
        "cohort",
        F.substring_index("release.folder", "/", -1).alias("release_folder"),
        "is_fallback",
    )


def _snapshot_files(files: DataFrame) -> DataFrame:
    """Return snapshot files with `snapshot_path`, the relative path (`below`) and `is_marker`."""
    folder = F.regexp_extract("file_path", f"{_SNAPSHOT_FOLDER}(?=/)", 0)
    return (
        files.filter(F.col("file_path").contains(f"/{SNAPSHOT_AREA}/"))
        .withColumn("snapshot_path", evaluate_once(folder))
        .filter(F.col("snapshot_path") != "")
        .withColumn("below", F.substr("file_path", F.length("snapshot_path") + 2))
        .withColumn("is_marker", (F.col("below") == MARKER) & (F.col("size_bytes") > 0))
    )


def _with_folder_parts(snapshots: DataFrame) -> DataFrame:
    """Parse `snapshot_path` into `workspace`, `cohort`, `snapshot_dt` and `layout` columns.

    The layout is 'nested' for `adult/20251206`, 'flat' for `adult_20251206`, or 'bare' for a date.
    """
    cohort, separator, dt = (
        F.regexp_extract("snapshot_path", _SNAPSHOT_FOLDER, n) for n in (1, 2, 3)
    )
    layout = (
        F.when(separator == "/", "nested")
        .when(separator == "_", "flat")
        .otherwise("bare")
    )
    workspace = F.substring_index("snapshot_path", "/", 1)
    return snapshots.withColumns(
        {"workspace": workspace, "cohort": cohort, "snapshot_dt": dt, "layout": layout}
    )


def _snapshot_candidates(files: DataFrame) -> DataFrame:
    """Return one row per snapshot folder and eligible cohort, with `is_complete`.

    A bare folder applies to every cohort that has no folder of its own in the workspace.
    """
    is_bare = F.col("layout") == "bare"
    cohorts = F.when(is_bare, string_array_literal(_COHORT_NAMES)).otherwise(
        F.array("cohort")
    )
    folders = (
        _snapshot_files(files)
        .groupBy("snapshot_path")
        .agg(F.bool_or("is_marker").alias("is_complete"))
        .transform(_with_folder_parts)
        .withColumn("cohort", F.explode(cohorts))
    )
    exclusions = (
        files.select(
            _workspace(),
            F.regexp_extract("file_path", _COHORT_FOLDER, 1).alias("cohort"),
        )
        .filter("cohort <> ''")
        .distinct()
        .withColumn("layout", F.lit("bare"))
    )
    return join_by_key(folders, exclusions, exclusions.columns, "left_anti")


def _with_snapshot(requests: DataFrame, files: DataFrame) -> DataFrame:
    """Add `snapshot`, a struct of `snapshot_dt`, `snapshot_path` and `is_complete`, or null."""
    join_key = ["workspace", "cohort", "dt"]
    sort_key = F.struct(
        "snapshot_dt", F.col("layout") != "flat", "snapshot_path", "is_complete"
    )
    # Each folder is a candidate for its own date and for a null date, which requests the latest.
    best_snapshots = (
        _snapshot_candidates(files)
        .withColumn("dt", F.explode(F.array("snapshot_dt", F.lit(None))))
        .groupBy(*join_key)
        .agg(F.max(sort_key).alias("snapshot"))
    )
    return join_by_key(requests, best_snapshots, join_key)


def choose_snapshots(requests: DataFrame, files: DataFrame) -> DataFrame:
    """Resolve `snapshot_path` and `snapshot_dt` for each request with a known cohort.

    Both are null if no snapshot matches. A request without a date gets the latest snapshot.
    Supports the same layouts as `read_snapshot`.
    """
    valid_requests = _with_canonical_cohort(requests).filter(
        F.col("cohort").isNotNull()
    )
    return _with_snapshot(valid_requests, files).select(
        "request_id", "cohort", "snapshot.snapshot_path", "snapshot.snapshot_dt"
    )


def snapshot_datasets(files: DataFrame) -> DataFrame:
    """List each snapshot's forms and tables, their sizes, and whether the snapshot is complete."""
    entry = F.substring_index("below", "/", 1)
    datasets = (
        _snapshot_files(files)
        .filter(entry.endswith(DATASET_SUFFIX))
        .groupBy("snapshot_path", entry.alias("entry"))
        .agg(F.count("*").alias("n_files"), F.sum("size_bytes").alias("total_bytes"))
        .transform(_with_folder_parts)
    )
    markers = _snapshot_files(files.filter(F.col("file_path").endswith(MARKER)))
    complete_snapshots = markers.filter("is_marker").select(
        "snapshot_path", "is_marker"
    )
    stem = F.left(F.col("entry"), F.length("entry") - len(DATASET_SUFFIX))
    form = F.when(
        stem.startswith(FORM_PREFIX), F.substr(stem, F.lit(len(FORM_PREFIX) + 1))
    )
    return join_by_key(datasets, complete_snapshots, ["snapshot_path"]).select(
        "snapshot_path",
        "snapshot_dt",
        F.when(form.isNull(), "table").otherwise("form").alias("kind"),
        F.coalesce(form, stem).alias("dataset"),
        "n_files",
        "total_bytes",
        F.col("is_marker").isNotNull().alias("is_complete"),
    )


def _compact_listing(files: DataFrame, study: str) -> DataFrame:
    """Reduce a listing to its folders, release files and markers. Other file names become '-'."""
    path = F.col("file_path")
    folder_patterns = (f"{_SNAPSHOT_FOLDER}/", _COHORT_FOLDER, r"\A[^/]*/(?:[^/]*/)?")
    folder = F.regexp_extract(path, "|".join(folder_patterns), 0)
    is_marker = (path == F.concat("folder", F.lit(MARKER))) & (F.col("size_bytes") > 0)
    is_relevant = F.greatest(is_marker, *(has_role(role, study) for role in ROLES))
    name = F.when(is_relevant, F.substring_index(path, "/", -1)).otherwise("-")
    listing = files.withColumn("folder", folder).select(
        F.concat("folder", name).alias("file_path")
    )
    return listing.distinct().withColumn("size_bytes", F.lit(1))


def plan_requests(
    requests: DataFrame, files: DataFrame, study: str = DEFAULT_STUDY
) -> DataFrame:
    """Return the `decision` for each request and the `folder_path` that it would read.

    The decision is the first that applies of 'unknown_cohort', 'bad_date', 'load' (a complete
    snapshot), 'build' (a release with all its files) and 'missing_files'. The listing is scanned
    once.
    """
    files = materialize(
        _compact_listing(files, study), scratch_path(files.sparkSession, "outline")
    )
    totals = _aggregate_files_by_role(files, study)
    folders = totals.filter("NOT is_workspace").select("folder", "is_complete")
    workspaces = totals.filter("is_workspace").select(
        "workspace",
        F.struct(F.col("workspace").alias("folder"), "is_complete").alias("loose"),
    )
    resolved = _with_snapshot(
        _with_release(_with_canonical_cohort(requests), folders, study), files
    )
    release = F.coalesce("release", "loose")
    decision = (
        F.when(F.col("cohort").isNull(), "unknown_cohort")
        .when(F.col("dt").isNull() | ~full_match("dt", DATE_PATTERN), "bad_date")
        .when(
            F.col("snapshot.is_complete") & ~F.col("recompile").eqNullSafe(True), "load"
        )
        .when(release["is_complete"], "build")
        .otherwise("missing_files")
    )
    folder = F.when(F.col("decision") == "load", F.col("snapshot.snapshot_path")).when(
        F.col("decision").isin("build", "missing_files"),
        F.coalesce("release.folder", "workspace"),
    )
    return (
        join_by_key(resolved, workspaces, ["workspace"])
        .withColumn("decision", decision)
        .select("request_id", "decision", folder.alias("folder_path"))
    )
