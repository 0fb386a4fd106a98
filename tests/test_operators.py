"""Test operators against hand-computed results and brute-force reference implementations."""

import random
from collections import Counter, defaultdict
from datetime import date, datetime, timedelta

import pandas as pd
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from lakeshape.operators import columns, joins, ordering
from lakeshape.operators.aggregates import concat_values_per_key
from lakeshape.operators.changes import diff_snapshots, build_validity_periods
from lakeshape.operators.graphs import connected_components, reachable
from lakeshape.operators.intervals import (
    count_covered_days,
    flag_followed_within,
    lookup_valid_on,
    merge_intervals,
)
from lakeshape.operators.labels import decode_options
from lakeshape.operators.learning import FeatureColumns, OutcomeModel
from lakeshape.operators.profiling import profile_columns
from tests.support import assert_rows, collect_records


@pytest.fixture
def frame(spark):
    def create_df(rows, ddl):
        schema = StructType.fromDDL(ddl)
        records = [dict(zip(schema.names, row, strict=True)) for row in rows]
        return spark.createDataFrame(
            pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
        ).repartition(3)

    return create_df


@pytest.fixture
def chance():
    return random.Random(7)


def day(epoch_day):
    return None if epoch_day is None else date(1970, 1, 1) + timedelta(epoch_day)


def test_rename_columns_raises_on_unknown_column(frame):
    with pytest.raises(ValueError, match="state_name"):
        columns.rename_columns(frame([], "statename string"), {"state_name": "status"})


def test_conform_schema_reorders_casts_and_adds_missing_columns(frame):
    assert_rows(
        columns.conform_schema(
            frame([("7", "x")], "B string, c string"), "a date, b int"
        ),
        [(None, 7)],
    )


def test_map_columns_accepts_pandas_udf(frame):
    @F.pandas_udf("string")
    def swap_case(values: pd.Series) -> pd.Series:
        return values.str.swapcase()

    df = frame([(1, "aB", None)], "n int, a string, b string")
    assert_rows(columns.map_columns(df, swap_case), [(1, "Ab", None)])


def test_profile_columns_supports_dotted_names_and_any_type(frame):
    df = frame(
        [("🎓a", 1.5, [1]), (None, None, None)],
        "`a.b` string, `c d` double, e array<int>",
    )
    expected = [
        ("a.b", 1, "text", 2, 1, 2),
        ("c d", 2, "float", 2, 1, None),
        ("e", 3, "array", 2, 1, None),
    ]
    assert_rows(profile_columns(df), expected)


def test_null_keys_match_only_in_null_safe_joins(frame):
    left = frame([(1,), (None,), (2,)], "k int")
    right = frame([(1, "one"), (None, "none")], "k int, v string")
    assert_rows(joins.lookup(left, right, "k"), [(1, "one"), (None, None), (2, None)])
    assert_rows(
        joins.lookup(left, right, "k", null_safe=True),
        [(1, "one"), (None, "none"), (2, None)],
    )
    assert_rows(joins.semi_join(left, right, "k"), [(1,)])
    assert_rows(joins.anti_join(left, right, "k"), [(None,), (2,)])


def test_names_are_inherited_only_from_existing_direct_parents(frame):
    programs = frame(
        [("a", "A"), ("b", "B"), ("c", None), ("d", "D"), ("e", "E")],
        "id string, name string",
    )
    links = frame(
        [("a", "b"), ("a", "b"), ("b", "c"), ("d", "gone"), ("e", "a"), ("e", "d")],
        "id string, core string",
    )
    expected = [
        ("a", "B"),
        ("b", None),
        ("c", None),
        ("d", "D"),
        ("e", "A"),
        ("e", "D"),
    ]
    assert_rows(
        joins.inherit_from_parents(programs, links, "id", "core", programs), expected
    )


@pytest.mark.parametrize("unused_codes", [0, 200])
def test_options_are_decoded_per_column_with_small_and_large_label_tables(
    frame, unused_codes
):
    labels = [
        ("flag", 1, "Yes"),
        ("flag", 1, "yes"),
        ("flag", 1, None),
        ("kind", 1, "Core"),
        ("other", 2, "Other"),
    ]
    labels += [("kind", 100 + n, "Unused") for n in range(unused_codes)]
    encoded = frame([(1, 1, 1), (2, None, 2)], "flag int, kind int, unlabelled int")
    decoded = decode_options(
        encoded,
        frame(labels, "attribute string, code int, label string"),
        encoded.columns,
    )
    assert_rows(decoded, [("Yes", "Core", None), (None, None, None)])


def test_concatenated_values_are_sorted_and_keep_duplicates(frame):
    names = frame(
        [(1, "b"), (1, "B"), (1, "b"), (1, None), (2, None)], "k int, name string"
    )
    assert_rows(concat_values_per_key(names, "k", "name", "names"), [(1, "B, b, b")])


def test_snapshot_diff_detects_all_change_types(frame):
    old = frame([(1, None, "x"), (2, None, "x"), (3, 1, "x")], "k int, a int, b string")
    new = frame(
        [(1, None, "x"), (2, 5, None), (4, None, None)], "k int, a int, b string"
    )
    assert_rows(
        diff_snapshots(old, new, "k", ["a", "b"]).select(
            "k", "change_type", "changed_columns"
        ),
        [
            (1, "unchanged", None),
            (2, "updated", "a,b"),
            (3, "deleted", None),
            (4, "inserted", None),
        ],
    )


def test_validity_period_ends_only_when_tracked_value_changes(frame):
    rows = [
        (1, 10, None),
        (1, 10, None),
        (1, 20, None),
        (1, 30, 7),
        (1, 40, None),
        (2, 5, 7),
    ]
    versions = frame(rows, "k int, t int, v int")
    expected = [
        (1, 1, 10, 30, None, 2),
        (1, 2, 30, 40, 7, 1),
        (1, 3, 40, None, None, 1),
        (2, 1, 5, None, 7, 1),
    ]
    assert_rows(build_validity_periods(versions, "k", "t", ["v"]), expected)


@pytest.mark.parametrize("rows_per_range", [40, 10_000])
def test_rows_are_numbered_within_groups_that_span_many_ranges(
    frame, chance, monkeypatch, rows_per_range
):
    monkeypatch.setattr(ordering, "ROWS_PER_RANGE", rows_per_range)
    groups = ["hot"] * 30 + [None] * 10 + ["", "É", *map(str, range(20))]
    start = datetime(2016, 1, 1)
    rows = [
        (chance.choice(groups), start + timedelta(microseconds=n)) for n in range(2000)
    ]
    group_counts, expected = Counter(), []
    for group, timestamp in rows:
        group_counts[group] += 1
        expected.append((group, timestamp, group_counts[group]))
    chance.shuffle(rows)
    assert_rows(
        ordering.number_rows(
            frame(rows, "g string, t timestamp_ntz"), "t", "n", within="g"
        ),
        expected,
    )


@pytest.mark.parametrize(
    ("count", "sizes"),
    [(0, []), (100, [100]), (200, [100, 100]), (275, [100, 100, 75])],
)
def test_page_bounds_cover_each_row_exactly_once(spark, count, sizes):
    pages = ordering.compute_page_bounds(spark.range(0, 7 * count, 7), "id", 100)
    expected = [
        (n, 100 * n, {"id": 700 * n}, {"id": 700 * n + 7 * size - 7}, size)
        for n, size in enumerate(sizes)
    ]
    assert_rows(pages, expected)


def test_equi_depth_partition_count_is_capped_at_row_count(spark):
    assert_rows(
        ordering.compute_equi_depth_bounds(spark.range(3), "id", 16).select(
            "part", "rows"
        ),
        [(0, 1), (1, 1), (2, 1)],
    )


@pytest.mark.parametrize("offset", [5, 20_000])
def test_fetch_page_handles_small_and_large_offsets(spark, offset):
    page = ordering.fetch_page(spark.range(30_000), "id", 2, offset, "place")
    assert_rows(page, [(offset, offset + 1), (offset + 1, offset + 2)])


def test_range_filters_cover_each_row_exactly_once_with_unsorted_boundaries(frame):
    rows = [(a, b) for a in (None, "a", "b", "c") for b in (None, 1, 2)]
    df = frame(rows, "a string, b int")
    ranges = ordering.KeyRanges(
        df.schema, ['{"b": 2}', '{"a": "b", "b": 2}', '{"a": "a"}']
    )
    assert_rows(
        columns.union_all([df.where(ranges.contains(n)) for n in range(len(ranges))]),
        rows,
    )


def test_overlapping_intervals_are_not_double_counted(frame):
    spans = [
        ("2010-01-01", "2012-01-01"),
        ("2011-01-01", "2013-01-01"),
        ("2011-06-01", "2011-07-01"),
    ]
    spans += [
        ("2015-01-01", "2015-06-01"),
        ("2015-06-01", "2016-01-01"),
        ("2020-01-01", "2019-01-01"),
    ]
    intervals = frame(
        [(1, *map(date.fromisoformat, span)) for span in spans], "k int, s date, e date"
    )
    expected = [
        (1, date(2010, 1, 1), date(2013, 1, 1), 1096, 3),
        (1, date(2015, 1, 1), date(2016, 1, 1), 365, 2),
    ]
    assert_rows(merge_intervals(intervals, "k", "s", "e"), expected)
    assert_rows(count_covered_days(intervals, "k", "s", "e"), [(1, 1461)])


def test_point_in_time_lookup_matches_brute_force(frame, chance):
    periods = []
    for period_id in range(300):
        start = chance.choice(
            [
                chance.randint(-2100, 2100),
                32 * chance.randint(-60, 60),
                1024,
                -1024,
                None,
            ]
        )
        length = chance.choice([-3, 0, 1, 2, 31, 32, 33, 70, 1023, 1024, 2500, None])
        periods.append(
            (
                period_id % 12,
                start,
                None if length is None else (start or 0) + length,
                period_id,
            )
        )
    probes = [
        (key, epoch_day) for key in range(12) for epoch_day in range(-2200, 2200)
    ] + [(1, None), (None, 5)]

    def reference_lookup(key, epoch_day):
        candidates = [
            period
            for period in periods
            if epoch_day is not None and period[0] == key and period[1] is not None
        ]
        return max(
            [
                (s, n)
                for _, s, e, n in candidates
                if s <= epoch_day and (e is None or epoch_day < e)
            ],
            default=(0, None),
        )[1]

    result = lookup_valid_on(
        frame([(key, day(epoch_day)) for key, epoch_day in probes], "k int, d date"),
        frame(
            [(key, day(s), day(e), n) for key, s, e, n in periods],
            "k int, s date, e date, n int",
        ),
        key="k",
        day="d",
        start="s",
        end="e",
        prefer=["s", "n"],
    )
    assert_rows(
        result,
        [
            (key, day(epoch_day), reference_lookup(key, epoch_day))
            for key, epoch_day in probes
        ],
    )


@pytest.mark.parametrize("broadcast_bytes", [-1, 10_000_000])
def test_lookup_handles_nulls_duplicates_and_ties_for_any_history_length(
    frame, chance, configure, broadcast_bytes
):
    configure("spark.sql.autoBroadcastJoinThreshold", broadcast_bytes)
    history_lengths = {None: 20} | {key: key for key in range(30)}
    bounds = [None, *range(-1100, 1100, 100)]
    periods = [
        (
            key,
            chance.choice(bounds),
            chance.choice(bounds),
            chance.randrange(3),
            chance.choice([None, "", "a"]),
        )
        for key, length in history_lengths.items()
        for _ in range(length)
    ]
    probes = [
        (key, epoch_day) for key in history_lengths for epoch_day in [*bounds, -1, 1]
    ]
    periods, probes = periods + periods[::7], probes + probes[::7]

    def reference_lookup(key, epoch_day):
        candidates = [
            period
            for period in periods
            if period[0] == key and None not in (key, epoch_day, period[1])
        ]
        matches = [
            (n, text)
            for _, s, e, n, text in candidates
            if s <= epoch_day and (e is None or epoch_day < e)
        ]
        return max(
            matches,
            key=lambda match: (match[0], match[1] is not None, match[1]),
            default=(None, None),
        )

    period_rows = [(key, day(s), day(e), n, text) for key, s, e, n, text in periods]
    result = lookup_valid_on(
        frame([(key, day(epoch_day)) for key, epoch_day in probes], "k int, d date"),
        frame(period_rows, "k long, d date, `valid.to` date, count int, text string"),
        key="k",
        day="d",
        start="d",
        end="valid.to",
        prefer=["count"],
    )
    assert result.columns == ["k", "d", "count", "text"]
    assert_rows(
        result,
        [
            (key, day(epoch_day), *reference_lookup(key, epoch_day))
            for key, epoch_day in probes
        ],
    )


@pytest.mark.parametrize("span", [0, 6, 90])
def test_flag_followed_within_matches_brute_force(frame, chance, span):
    events = [(chance.randrange(3), chance.randint(-400, 400)) for _ in range(15)]
    probes = [(key, epoch_day) for key in range(4) for epoch_day in range(-500, 500)]
    flagged = flag_followed_within(
        frame(
            [(key, day(epoch_day)) for key, epoch_day in [*probes, (1, None)]],
            "k int, d date",
        ),
        frame(
            [(key, day(epoch_day)) for key, epoch_day in [*events, (1, None)]],
            "k int, d date",
        ),
        key="k",
        day="d",
        days=span,
        flag="followed",
    )
    expected = [
        (key, day(n), any(k == key and 0 <= e - n <= span for k, e in events))
        for key, n in probes
    ]
    assert_rows(flagged, [*expected, (1, None, False)])


def bfs_distances(edges, origin):
    """Return the minimum hop count (at least one) from origin to each reachable node, using breadth-first search."""
    adjacency, distances, frontier, hops = defaultdict(set), {}, {origin}, 0
    for a, b in edges:
        adjacency[a].add(b)
    while frontier := {b for a in frontier for b in adjacency[a]} - distances.keys():
        hops += 1
        distances |= dict.fromkeys(frontier, hops)
    return distances


def test_connected_components_on_chain_star_and_random_graphs(frame, chance):
    chain = chance.sample(range(300), 300)
    edges = [
        *zip(chain, chain[1:], strict=False),
        *((500, leaf) for leaf in range(400, 460)),
        (700, 700),
        (701, None),
    ]
    edges += [
        (chance.randint(1000, 1080), chance.randint(1000, 1080)) for _ in range(50)
    ]
    undirected_edges = [
        pair for a, b in edges if b is not None for pair in ((a, b), (b, a))
    ]
    component_ids = {
        node: min(bfs_distances(undirected_edges, node))
        for node in {a for a, _ in undirected_edges}
    }
    expected = [
        (node, component)
        for node, component in component_ids.items()
        if node != component
    ]
    assert_rows(connected_components(frame(edges, "a int, b int")), expected)


def test_reachability_through_chains_cycles_and_shortcuts(frame, chance):
    edges = (
        [(n, n + 1) for n in range(37)]
        + [(100 + n, 100 + (n + 1) % 8) for n in range(8)]
        + [(200, 200), (5, 9)]
    )
    edges += [(chance.randint(300, 330), chance.randint(300, 330)) for _ in range(40)]
    expected = [
        (a, b, hops)
        for a in {a for a, _ in edges}
        for b, hops in bfs_distances(edges, a).items()
    ]
    assert_rows(reachable(frame([*edges, (1, None)], "a int, b int")), expected)


def test_model_fits_frequent_categories_and_regularizes_rare_and_unseen_ones(
    frame, tmp_path
):
    examples = (
        [("a", n < 900) for n in range(1000)]
        + [(None, n < 100) for n in range(1000)]
        + [("rare", True)]
    )
    model = OutcomeModel.train(
        FeatureColumns(["x"]),
        frame(examples, "x string, y boolean"),
        F.col("y"),
        str(tmp_path / "m"),
    )
    scored = model.score(
        frame([("a",), (None,), ("rare",), ("unseen",)], "x string"), "p"
    )
    # With a regularization penalty of 4, a single example shifts the log odds by about 0.5 / 4.25.
    expected = {"a": 0.9, None: 0.1, "rare": 0.53, "unseen": 0.5}
    assert {row["x"]: row["p"] for row in collect_records(scored)} == pytest.approx(
        expected, abs=0.02
    )
