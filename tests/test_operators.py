"""Tests for the general-purpose operators, using brute-force results as the reference."""

import random
import statistics
from collections import Counter
from datetime import date, timedelta
from decimal import Decimal

import pytest
from pyspark.sql.types import StructType

from refundry.operators.components import connected_components
from refundry.operators.dedupe import (
    all_but_first,
    write_bucketed,
    keep_first,
    deduplicate_and_join,
)
from refundry.operators.frames import from_rows, merge_single_rows, with_grand_totals
from refundry.operators.joins import latest_as_of, lookup_join, lookup_effective
from refundry.operators.margins import fit_rates
from refundry.operators.medians import exact_medians, value_counts
from refundry.operators.ranking import lowest_two, add_row_numbers
from refundry.operators.sampling import sample_stratified
from tests.rows import collect_by_key

NO_COALESCE_CONF = {"spark.sql.adaptive.coalescePartitions.enabled": "false"}


@pytest.fixture
def frame(spark):
    return lambda rows, schema: from_rows(
        spark, rows, StructType.fromDDL(schema)
    ).repartition(5)


@pytest.fixture
def rng():
    return random.Random(5)


def collect_multiset(df):
    return Counter(map(tuple, df.collect()))


def random_date(rng):
    return date(2025, 1, 1) + timedelta(days=rng.randrange(15))


def test_deduplication_splits_input_into_first_rows_and_duplicates(frame, rng):
    rows = [
        (rng.choice(["hot", f"k{rng.randrange(60)}"]), rng.randrange(4))
        for _ in range(400)
    ]
    min_ranks = {
        key: min(rank for other_key, rank in rows if other_key == key)
        for key, _ in rows
    }
    df = frame(rows, "key string, rank int")
    assert collect_multiset(keep_first(df, "key", ["rank"])) == Counter(
        min_ranks.items()
    )
    assert collect_multiset(all_but_first(df, "key", ["rank"])) == Counter(
        rows
    ) - Counter(min_ranks.items())
    key_counts = Counter(key for key, _ in rows)
    assert collect_by_key(
        keep_first(df, "key", ["rank"], n="count(*)"), "key", "rank", "n"
    ) == {k: (min_ranks[k], key_counts[k]) for k in min_ranks}
    joined_df = deduplicate_and_join(
        df,
        "key",
        ["rank"],
        write_bucketed(frame([("hot", 9)], "key string, extra int"), "key"),
    )
    assert collect_by_key(joined_df, "key", "rank", "extra") == {
        k: (min_ranks[k], 9 if k == "hot" else None) for k in min_ranks
    }


def test_lookup_join_preserves_all_rows_and_never_matches_null_keys(frame):
    df = frame([(1, "a"), (2, None), (3, "z")], "id int, k string")
    lookup_df = frame([("a", 7), (None, 8)], "k string, v int")
    assert collect_by_key(
        lookup_join(df, lookup_df, ["k"], scatter_by="id"), "id", "k", "v"
    ) == {
        1: ("a", 7),
        2: (None, None),
        3: ("z", None),
    }


def test_latest_as_of(frame, rng):
    keys = ["a", "a", "b", "c", None]
    events = [(rng.choice(keys), random_date(rng), f"e{n}") for n in range(40)]
    queries = [
        (rng.choice([*keys, "d"]), rng.choice([random_date(rng)] * 9 + [None]))
        for _ in range(200)
    ]
    expected = set()
    for key, day in queries:
        if candidates := [
            (event_date, value)
            for event_key, event_date, value in events
            if key and day and event_key == key and event_date <= day
        ]:
            expected.add((key, day, max(candidates)[1]))
    result = latest_as_of(
        frame(queries, "k string, d date"),
        frame(events, "k string, d date, v string"),
        ["k"],
        "d",
        "v",
    )
    assert collect_multiset(result) == Counter(expected)


def test_lookup_effective(frame, rng):
    end_dates = [None, date.max, *(random_date(rng) for _ in range(12))]
    history = [
        (
            rng.choice("aaabc"),
            random_date(rng),
            rng.choice(end_dates),
            n,
            rng.choice([f"v{n}", None]),
        )
        for n in range(30)
    ]
    rows = [
        (
            n,
            rng.choice(["a", "b", "c", "z", None]),
            rng.choice([random_date(rng)] * 9 + [None]),
        )
        for n in range(300)
    ]
    expected = {}
    for row_id, key, day in rows:
        candidates = [
            (
                day is not None and start <= day <= (end or date.max),
                start,
                entry_no,
                value,
            )
            for history_key, start, end, entry_no, value in history
            if history_key == key
        ]
        expected[row_id] = (
            (max(candidates)[3], max(candidates)[0]) if candidates else (None, None)
        )
    result = lookup_effective(
        frame(rows, "id int, k string, d date"),
        frame(history, "k string, since date, until date, entry_no int, v string"),
        key="k",
        day="d",
        valid_from="since",
        valid_to="until",
        tie_break="entry_no",
        scatter_by="id",
    )
    assert collect_by_key(result, "id", "v", "is_covered") == expected


def test_row_numbers_are_consecutive_across_partitions(frame, rng, configured):
    rows = [(rng.choice("aaab"), value) for value in rng.sample(range(10_000), 500)]
    with configured(NO_COALESCE_CONF):
        row_numbers = collect_by_key(
            add_row_numbers(frame(rows, "g string, v int"), ["-v"], "n", group="g"),
            "v",
            "n",
        )
    assert row_numbers == {
        v: sum(g == other_g and other_v >= v for other_g, other_v in rows)
        for g, v in rows
    }


def test_get_lowest_two(frame):
    members_df = frame(
        [("a", "3"), ("a", "10"), ("a", "2"), ("b", "1"), (None, "0")],
        "k string, m string",
    )
    result = collect_by_key(
        lowest_two(members_df, ["k"], "m"), "k", "lowest", "second_lowest", "members"
    )
    assert result == {"a": ("10", "2", 3), "b": ("1", None, 1)}


def test_medians_are_exact(frame, rng):
    groups = {
        "one": [5],
        "far_apart": [-(10**15), 10**17],
        "one_band": [10**9 + n for n in range(100)],
        "mostly_equal": [7] * 300 + [1, 2, 900],
        "around_zero": [-1, 0, 0, 1, 1, 2],
        **{
            f"random{n}": [rng.randrange(-500, 90_000) for _ in range(n)]
            for n in (2, 3, 50, 301)
        },
    }
    amounts = {
        name: [Decimal(cents) / 100 for cents in values]
        for name, values in groups.items()
    }
    df = frame(
        [
            (name, value)
            for name, values in amounts.items()
            for value in [*values, None]
        ],
        "g string, v decimal(18,2)",
    )
    medians = collect_by_key(
        exact_medians(value_counts(df, ["g"], "v"), ["g"]), "g", "median"
    )
    assert medians == {
        name: float(statistics.median(values)) for name, values in amounts.items()
    }


def test_single_row_helpers(frame):
    df = frame([(1,), (3,)], "v int")
    assert collect_multiset(with_grand_totals(df, s="sum(v)", m="max(v)")) == Counter(
        [(1, 4, 3), (3, 4, 3)]
    )
    assert collect_multiset(
        merge_single_rows(df.filter("v = 1"), frame([], "w string"))
    ) == Counter([(1, None)])


@pytest.mark.parametrize("quota", [5, 1200])
def test_stratified_sample_has_exact_size_and_is_independent_of_partitioning(
    spark, quota
):
    population_df = spark.range(3000).selectExpr(
        "string(id) AS id",
        "CASE WHEN id < 3 THEN 'rare' WHEN id < 9 THEN 'x' ELSE 'big' END AS s",
    )
    quotas = {"rare": quota, "big": quota}
    sample_df = sample_stratified(population_df, "s", "id", quotas, seed=1)
    expected = [("rare", n, 3) for n in (1, 2, 3)] + [
        ("big", n + 1, 2991) for n in range(quota)
    ]
    assert collect_multiset(sample_df.select("s", "draw_no", "pool_size")) == Counter(
        expected
    )
    assert collect_multiset(
        sample_stratified(population_df.repartition(3), "s", "id", quotas, seed=1)
    ) == collect_multiset(sample_df)
    assert collect_multiset(
        sample_stratified(population_df, "s", "id", quotas, seed=2)
    ) != collect_multiset(sample_df)


def test_stratified_sample_is_uniform_within_stratum(spark):
    population_df = spark.range(10_000).selectExpr(
        "format_string('TK-%09d', id) AS ticket", "'all' AS s", "id"
    )
    decile_counts = Counter(
        row.id // 1000
        for row in sample_stratified(
            population_df, "s", "ticket", {"all": 1000}, seed=3
        ).collect()
    )
    assert len(decile_counts) == 10 and all(
        65 <= count <= 135 for count in decile_counts.values()
    )


def test_connected_components_of_chains_stars_and_cycles(frame, rng):
    chain = rng.sample(range(300), 300)
    edges = [(f"c{a}", f"c{b}") for a, b in zip(chain, chain[1:], strict=False)] + [
        ("hub", f"s{n}") for n in range(200)
    ]
    edges += [
        ("x", "y"),
        ("y", "z"),
        ("z", "x"),
        ("y", "x"),
        ("p", "q"),
        ("loop", "loop"),
        ("half", None),
    ]
    nodes_by_component = {}
    for node, component in collect_by_key(
        connected_components(frame(edges, "a string, b string")), "node", "component"
    ).items():
        nodes_by_component.setdefault(component, set()).add(node)
    expected = [
        {"p", "q"},
        {"x", "y", "z"},
        {"hub", *(f"s{n}" for n in range(200))},
        {f"c{n}" for n in chain},
    ]
    assert sorted(nodes_by_component.values(), key=len) == expected


CELL_SCHEMA = "a string, b string, exposure long, observed long"


def test_fitted_rates_are_multiplicative_and_match_marginal_totals(frame):
    cells = [
        ("p", "x", 100, 30),
        ("p", "y", 90, 9),
        ("q", "x", 80, 8),
        ("q", "y", 100, 20),
        ("r", "x", 5, 0),
    ]
    rates = {
        (row.a, row.b): row.rate
        for row in fit_rates(frame(cells, CELL_SCHEMA), ["a", "b"]).collect()
    }
    for level in "pqrxy":
        expected = sum(
            rates[a, b] * exposure for a, b, exposure, _ in cells if level in (a, b)
        )
        assert expected == pytest.approx(
            sum(observed for a, b, _, observed in cells if level in (a, b)), rel=1e-8
        )
    assert rates["p", "x"] * rates["q", "y"] == pytest.approx(
        rates["p", "y"] * rates["q", "x"]
    )


@pytest.mark.parametrize(("levels", "weight"), [(4, 1), (15, 1), (15, 1000), (2000, 1)])
def test_fit_converges_on_sparse_and_skewed_tables(frame, rng, levels, weight):
    cells = {}
    for _ in range(3 * levels):
        exposure = rng.randint(1, 20) * rng.choice([1, weight])
        key = f"a{rng.randrange(levels)}", f"b{rng.randrange(15)}"
        cells[key] = (*key, exposure, rng.choice([0, rng.randint(0, exposure)]))
    residuals = Counter()
    for a, b, rate in fit_rates(
        frame(cells.values(), CELL_SCHEMA), ["a", "b"]
    ).collect():
        *_, exposure, observed = cells[a, b]
        residuals.update(dict.fromkeys([a, b], rate * exposure - observed))
    assert max(map(abs, residuals.values())) < 1e-6


@pytest.mark.parametrize("other_cells", [0, 60_000])
def test_fit_converges_to_boundary_solution_regardless_of_table_size(
    spark, frame, other_cells
):
    cells_df = frame(
        [("p", "x", 10, 4), ("p", "y", 10, 0), ("q", "y", 10, 3)], CELL_SCHEMA
    )
    padding_df = spark.range(other_cells).selectExpr(
        "string(id DIV 40)", "string(id % 40)", "9 + id % 11", "id % 7"
    )
    rates = {
        (row.a, row.b): row.rate
        for row in fit_rates(cells_df.union(padding_df), ["a", "b"])
        .filter("a >= 'p'")
        .collect()
    }
    expected = {("p", "x"): 0.4, ("p", "y"): 0, ("q", "y"): 0.3}
    assert rates == pytest.approx(expected, abs=1e-9 if other_cells else 1e-10)
