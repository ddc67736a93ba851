"""Tests for reports with no SQL equivalent, checked against brute-force results on small inputs."""

from __future__ import annotations

import math
import random
from itertools import product

import pytest
from pyspark.sql import functions as F

from formloom.functions.branching import parse_branching_logic
from formloom.operators.linkage import connected_components
from formloom.operators.sampling import stratified_sample
from formloom.operators.tables import create_local_table
from formloom.operators.validation import find_hidden_answers
from formloom.plans.dictionary import Field
from formloom.queries.cohort import approx_lab_quantiles
from tests.support import (
    assert_rows,
    collect_multiset,
    make_export,
    make_row,
    write_study_tables,
)

BRANCHING_LOGIC_CASES = {
    "[a] = '1'": lambda a, b, c: a == "1",
    "[a]<>''": lambda a, b, c: a != "",
    "[a] = '1' OR [b] = '1' and [c(-88)] <> '1'": lambda a, b, c: a == "1"
    or (b == "1" != c),
    "(([a]='1')or[b]='1')And\n[c(-88)]='1'": lambda a, b, c: "1" in (a, b) and c == "1",
    r"[a] = 'x or \ (y)'": lambda a, b, c: a == r"x or \ (y)",
}


@pytest.fixture(scope="module")
def branching(spark, tmp_path_factory):
    """Write a study with one field per branching expression and one row per value combination.

    Return the study directory and the expected visibility of each field in each row.
    """
    fields = [
        Field(f"q{n}", "f", branching_logic=logic, required="y")
        for n, logic in enumerate(BRANCHING_LOGIC_CASES)
    ]
    values = (None, "", "1", " 1", r"x or \ (y)")
    rows, cases = [], []
    for i, (a, b, c, answer) in enumerate(
        product(values, values, values, (None, "", " "))
    ):
        rows.append(
            make_row(str(i), a=a, b=b, c____88=c, **{f.name: answer for f in fields})
        )
        for field in fields:
            is_shown = BRANCHING_LOGIC_CASES[field.branching_logic](
                a or "", b or "", c or ""
            )
            cases.append((rows[-1], field.name, is_shown))
    data_dir = tmp_path_factory.mktemp("branching")
    return (
        write_study_tables(spark, data_dir, rows, fields=[*fields, Field("b", "f")]),
        cases,
    )


@pytest.mark.parametrize(
    "logic",
    [
        "[a] = 1",
        "[a] > '1'",
        "[z] = '1'",
        "[A] = '1'",
        "([a] = '1'",
        "[a] = '1' or",
        "()",
        " ",
    ]
    + ["[a] = '1' [a] = '2'", "not [a] = '1'", "[a] = '1'; DROP TABLE x"],
)
def test_unsupported_branching_logic_returns_none(spark, logic):
    assert parse_branching_logic(logic, ["a"]) is None


def test_field_with_unsupported_logic_is_skipped_with_warning(spark, caplog):
    export = make_export(spark, [make_row("r", a="1")])
    assert find_hidden_answers(
        export, [Field("a", branching_logic="[a] > 5")]
    ).isEmpty()
    assert "not checking a" in caplog.text


def test_connected_components_on_chain_star_and_random_graphs(spark):
    rng = random.Random(5)
    chain = rng.sample(range(100), 100)
    edges = [
        *zip(chain, chain[1:], strict=False),
        *((199, leaf) for leaf in range(100, 199)),
    ]
    edges += [(rng.randrange(200, 400), rng.randrange(200, 400)) for _ in range(150)]
    edges += [(500, 500), (501, 502), (502, 501), (501, 502)]
    components = {node: {node} for edge in edges for node in edge}
    for src, dst in edges:
        merged = components[src] | components[dst]
        components |= dict.fromkeys(merged, merged)
    expected = [
        (node, min(component))
        for node, component in components.items()
        if node != min(component)
    ]
    assert_rows(
        connected_components(create_local_table(spark, edges, "a int, b int")), expected
    )


@pytest.mark.parametrize("bucket_bits", [2, 12])
def test_bucketed_sampling_matches_full_stratum_ranking(spark, bucket_bits):
    units = spark.range(3000).withColumn("stratum", F.floor(F.log2(F.col("id") + 1)))
    by_stratum = {}
    for unit, stratum in units.orderBy(F.xxhash64(F.lit(3), "id")).collect():
        by_stratum.setdefault(stratum, []).append(unit)
    expected = [
        (unit, stratum, len(ranked))
        for stratum, ranked in by_stratum.items()
        for unit in ranked[: math.ceil(len(ranked) / 7)]
    ]
    sample = stratified_sample(
        units, "stratum", "id", 7, seed=3, bucket_bits=bucket_bits
    )
    assert_rows(sample, expected)


def test_approx_lab_quantiles_are_within_rank_tolerance(spark, tmp_path):
    rng = random.Random(6)
    values = sorted(round(rng.lognormvariate(3, 0.7), 2) for _ in range(30_000))
    rows = [
        make_row("ill", lab_test="crp", lab_value=f"{value:.2f}") for value in values
    ]
    rows += [
        make_row("ill", lab_test="crp", lab_value=invalid_value)
        for invalid_value in ("<5", "NaN", " 7", "999", "-1")
    ]
    rows += [
        make_row(record_id, lab_test="crp", lab_value="1")
        for record_id in ("well", "unsure", "unknown")
    ]
    rows += [
        make_row("ill", infect_yn="1"),
        make_row("well", infect_yn="0"),
        make_row("unsure", infect_yn="9"),
    ]
    rng.shuffle(rows)
    uninfected, infected = sorted(
        approx_lab_quantiles(spark, write_study_tables(spark, tmp_path, rows)).collect()
    )
    assert uninfected == ("crp", "0", 1, *[1.0] * 5) and infected.n_results == len(
        values
    )
    for quantile, estimate in zip(
        (0.025, 0.25, 0.5, 0.75, 0.975), infected[3:], strict=True
    ):
        rank = round(quantile * len(values))
        assert estimate in values[rank - 15 : rank + 15]
