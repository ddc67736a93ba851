"""Build a cohort's snapshot from the command line or with spark-submit."""

from __future__ import annotations

import argparse
import logging
import sys
from collections.abc import Sequence

from formloom.errors import (
    IncompleteReleaseError,
    RepeatedKeyError,
    SnapshotConflictError,
)
from formloom.jobs.build import load_cohort
from formloom.plans.cohorts import COHORT_BY_ALIAS
from formloom.plans.layout import (
    DEFAULT_RELEASES_DIR,
    DEFAULT_SNAPSHOTS_DIR,
    DEFAULT_STUDY,
    validate_date,
)
from formloom.session import start_session


def main(argv: Sequence[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="formloom", description=__doc__)
    parser.add_argument("cohort", type=str.lower, choices=COHORT_BY_ALIAS)
    parser.add_argument(
        "dt", type=validate_date, help="the date of the snapshot, as YYYYMMDD"
    )
    parser.add_argument(
        "--releases", default=DEFAULT_RELEASES_DIR, help="where the releases lie"
    )
    parser.add_argument(
        "--snapshots", default=DEFAULT_SNAPSHOTS_DIR, help="where the snapshots go"
    )
    parser.add_argument(
        "--study", default=DEFAULT_STUDY, help="how the release's names start"
    )
    parser.add_argument(
        "--recompile", action="store_true", help="replace a finished snapshot"
    )
    parser.add_argument("--on-repeats", choices=("fail", "quarantine"), default="fail")
    args = parser.parse_args(argv)

    logging.basicConfig(format="%(levelname)s %(message)s")
    try:
        snapshot = load_cohort(
            start_session(),
            args.cohort,
            args.dt,
            args.releases,
            args.snapshots,
            recompile=args.recompile,
            on_repeats=args.on_repeats,
            study=args.study,
        )
    except (IncompleteReleaseError, RepeatedKeyError, SnapshotConflictError) as error:
        print(f"formloom: {error}", file=sys.stderr)
        return 1
    status = "built" if snapshot.was_built else "found"
    print(f"{status} {snapshot.path} with {len(snapshot.form_names)} forms")
    return 0


if __name__ == "__main__":
    sys.exit(main())
