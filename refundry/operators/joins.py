"""Lookups that preserve row count: by join key, as of a date, and against an effective-dated history.

None uses a broadcast hint. Spark broadcasts a side that passes its size check and otherwise uses a shuffle join.
"""

from __future__ import annotations

import threading
from collections.abc import Iterable, Sequence
from typing import Protocol

from pyspark.sql import DataFrame
from pyspark.sql.functions import desc, expr

from refundry.functions.sql import all_not_null, is_in
from refundry.operators.frames import with_columns, estimate_size_bytes, aggregate

_SAMPLE_FRACTION = 0.01
_HOT_KEY_FRACTION = 0.01

# Sentinel epoch days that sort before and after every date.
_DAWN, _DUSK = -(2**31) + 1, 2**31 - 1


def fits_broadcast(df: DataFrame) -> bool:
    """Return whether a DataFrame's estimated size is within the session's broadcast join threshold."""
    threshold = (
        df.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    return estimate_size_bytes(df) <= threshold


class HotKeyProvider(Protocol):
    """Provides the join key values that are frequent enough to need salting."""

    def hashes(self, key: Sequence[str]) -> list[int]:
        """Return the ``xxhash64`` hashes of a bounded number of hot keys."""


class HotKeys:
    """Detects frequent values for multiple keys of a DataFrame, in a single pass on first access."""

    def __init__(self, df: DataFrame, *keys: Sequence[str]) -> None:
        self._frame = df
        self._keys = [tuple(key) for key in keys]
        self._found: dict[tuple[str, ...], list[int | None]] = {}
        self._lock = threading.Lock()

    def hashes(self, key: Sequence[str]) -> list[int]:
        """Return up to 100 key hashes, including all that reach 1% of a sample. Affects partition balance, not results."""
        with self._lock:
            if not self._found:
                hash_exprs = (
                    f"IF({all_not_null(key)}, {_hash(key)}, NULL) AS key{i}"
                    for i, key in enumerate(self._keys)
                )
                sample = self._frame.sample(_SAMPLE_FRACTION, seed=0).selectExpr(
                    *hash_exprs
                )
                self._found = dict(
                    zip(
                        self._keys,
                        sample.freqItems(sample.columns, _HOT_KEY_FRACTION).first(),
                        strict=True,
                    )
                )
        return [value for value in self._found[tuple(key)] if value is not None]

    def condition(self, key: Sequence[str]) -> str:
        """Return a SQL predicate that matches rows with a hot ``key``."""
        return is_in(_hash(key), self.hashes(key))


class PrecountedHotKeys:
    """Reads the most frequent key values from a table with a precomputed ``count`` per value."""

    def __init__(self, counts: DataFrame, count: str) -> None:
        self._ranked = counts.orderBy(desc(count))

    def hashes(self, key: Sequence[str]) -> list[int]:
        """Return the hashes of the top 100 keys, with no minimum frequency. Affects partition balance, not results."""
        return [
            value
            for (value,) in self._ranked.selectExpr(_hash(key)).take(
                round(1 / _HOT_KEY_FRACTION)
            )
        ]


def lookup_join(
    rows: DataFrame,
    lookup_df: DataFrame,
    on: Sequence[str],
    *,
    scatter_by: str | None = None,
    keys_like: DataFrame | HotKeyProvider | None = None,
    condition: str = "true",
    how: str = "left",
    short_keys: bool = False,
) -> DataFrame:
    """Join ``lookup_df`` to ``rows`` using the join keys ``on``, handling data skew in ``rows``.

    ``scatter_by`` names a high-cardinality column used to distribute rows with null keys, which never match.
    It also salts hot keys if ``lookup_df`` is too large to broadcast and ``keys_like`` is given: either a
    ``HotKeyProvider`` or a DataFrame that is cheap to sample and has a key distribution similar to ``rows``.

    Remaining skew is left to adaptive query execution, which can split a partition only if both sides read directly
    from an exchange. The extra hash key ensures this even when ``lookup_df`` is aggregated on the same keys.
    Hashes do not compress, so with ``short_keys`` the hash is recomputed after the shuffle instead of being shuffled.
    """
    key_aliases = {key: f"_table_{key}" for key in on}
    left_hash = _hash(on)
    right_hash = _hash(key_aliases.values())
    if isinstance(keys_like, DataFrame):
        keys_like = HotKeys(keys_like, on)
    hot_hashes = (
        keys_like.hashes(on)
        if scatter_by and keys_like and not fits_broadcast(lookup_df)
        else []
    )
    lookup_df = lookup_df.withColumnsRenamed(key_aliases)
    if hot_hashes:
        num_salts = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
        lookup_df = lookup_df.selectExpr(
            "*",
            f"explode(sequence(0L, IF({is_in(right_hash, hot_hashes)}, {num_salts - 1}, 0))) AS _salt",
        )
        left_hash = f"xxhash64({left_hash}, IF({is_in(left_hash, hot_hashes)}, pmod(xxhash64({scatter_by}), {num_salts}), 0L))"
        right_hash = f"xxhash64({right_hash}, _salt)"
    if scatter_by:
        left_hash = f"IF({all_not_null(on)}, {left_hash}, xxhash64({scatter_by}))"
    if not short_keys:
        # Projecting the hashes as columns keeps the hot key list out of the join condition, so it is stable across plans.
        rows = with_columns(rows, _slot=left_hash)
        lookup_df = with_columns(lookup_df, _table_slot=right_hash)
        left_hash, right_hash = "_slot", "_table_slot"
    key_conditions = (f"{key} = {alias}" for key, alias in key_aliases.items())
    join_conditions = [f"{left_hash} = {right_hash}", *key_conditions, f"({condition})"]
    joined = rows.join(lookup_df, expr(" AND ".join(join_conditions)), how)
    return joined.drop("_slot", "_table_slot", "_salt", *key_aliases.values())


def lookup_join_stored(
    rows: DataFrame,
    lookup_df: DataFrame,
    on: Sequence[str],
    scatter_by: str,
    how: str = "left",
) -> DataFrame:
    """Run ``lookup_join`` on materialised ``rows``, sampling them directly to detect hot keys."""
    return lookup_join(
        rows, lookup_df, on, scatter_by=scatter_by, keys_like=rows, how=how
    )


def _hash(columns: Iterable[str]) -> str:
    return f"xxhash64({', '.join(columns)})"


def latest_as_of(
    queries: DataFrame,
    events: DataFrame,
    keys: Sequence[str],
    day: str,
    value: str,
    count: str | None = None,
) -> DataFrame:
    """For each distinct (``keys``, ``day``) in ``queries``, return the latest event ``value`` on or before that day.

    Same-day ties resolve to the greatest value, and unmatched queries are dropped. Both inputs are aggregated
    to one row per key and day before the window, so even a hot key's window is bounded by the number of distinct
    days, and each query matches at most one event. If given, ``count`` names an output column with the number
    of query rows for that key and day.
    """
    group_cols = [*keys, day]
    query_rows = queries.selectExpr(*group_cols, f"NULL AS {value}", "1 AS _asked")
    combined = (
        events.selectExpr(*group_cols, value, "0 AS _asked")
        .unionByName(query_rows)
        .filter(all_not_null(group_cols))
    )
    key_hash = f"{_hash(keys)} AS _hash"
    timeline = aggregate(
        combined, [key_hash, *group_cols], _latest=f"max({value})", _asked="sum(_asked)"
    )
    forward_fill_expr = f"""last(_latest, true) OVER (
        PARTITION BY _hash, {', '.join(keys)} ORDER BY {day} ROWS UNBOUNDED PRECEDING) AS {value}"""
    matched = timeline.selectExpr(*group_cols, forward_fill_expr, "_asked").filter(
        f"_asked > 0 AND {value} IS NOT NULL"
    )
    return (
        matched.withColumnRenamed("_asked", count) if count else matched.drop("_asked")
    )


def lookup_effective(
    rows: DataFrame,
    history: DataFrame,
    *,
    key: str,
    day: str,
    valid_from: str,
    valid_to: str,
    tie_break: str,
    scatter_by: str,
    keys_like: DataFrame | HotKeys | None = None,
) -> DataFrame:
    """Join each row to the ``history`` record effective on its ``day`` and add an ``is_covered`` flag.

    Both dates are inclusive and a null ``valid_to`` is open-ended. Among the records covering the day, or all
    records for the key if none does, the one with the latest ``valid_from`` and then the greatest ``tie_break``
    is selected. The history is first split into disjoint intervals, so each row has at most one match.
    """
    attributes = [
        name
        for name in history.columns
        if name not in (key, valid_from, valid_to, tie_break)
    ]
    validity_ranges = aggregate(
        history,
        [
            key,
            f"unix_date({valid_from}) AS opens",
            f"coalesce(unix_date({valid_to}) + 1, {_DUSK}) AS closes",
        ],
        line=f"max({tie_break})",
        entry=f"max_by(struct({', '.join(attributes)}), {tie_break})",
    )
    dated_df = with_columns(rows, _when=f"coalesce(unix_date({day}), {_DAWN})")
    range_condition = "_when >= _start AND _when < _end"
    intervals = _build_disjoint_intervals(validity_ranges, key)
    joined = lookup_join(
        dated_df,
        intervals,
        [key],
        scatter_by=scatter_by,
        keys_like=keys_like,
        condition=range_condition,
        short_keys=True,
    )
    return joined.drop("_when", "_start", "_end")


def _build_disjoint_intervals(validity_ranges: DataFrame, key: str) -> DataFrame:
    """Split the full timeline at every range boundary and assign each interval its highest-priority record.

    There is one range per distinct pair of dates. Among ranges with the same start date, only those that end after all
    higher-priority ones can be selected. Each key's array is therefore bounded by its distinct dates, not its row count.
    """
    window_spec = (
        f"PARTITION BY {key}, opens ORDER BY line DESC ROWS UNBOUNDED PRECEDING"
    )
    candidates = with_columns(
        validity_ranges, longest=f"max(closes) OVER ({window_spec})"
    ).filter("closes = longest")
    ranges_by_key = aggregate(
        candidates,
        [key],
        spans="sort_array(collect_list(struct(opens, line, closes, entry)), false)",
    )
    boundaries_expr = f"sort_array(array_distinct(concat(array({_DAWN}, {_DUSK}), spans.opens, spans.closes)))"
    interval_struct = """named_struct(
        '_start', cut,
        '_end', cuts[position + 1],
        'covering', get(filter(spans, span -> span.opens <= cut AND cut < span.closes), 0).entry,
        'latest', spans[0].entry)"""
    intervals = with_columns(ranges_by_key, cuts=boundaries_expr).selectExpr(
        key,
        f"inline(transform(slice(cuts, 1, size(cuts) - 1), (cut, position) -> {interval_struct}))",
    )
    resolved = with_columns(intervals, entry="coalesce(covering, latest)")
    return resolved.selectExpr(
        key, "_start", "_end", "entry.*", "covering IS NOT NULL AS is_covered"
    )
