"""Find when the level of a series changed for good.

A series is cut into runs so that the distances of its values to their run's median,
plus a price per cut, are smallest. The search is exact (dynamic programming over
the series' own weeks) and each series is one bounded array, so Spark spreads the series.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from demandlens.sources.schemas import PAIR_KEYS

LEAST_RUN = 13


def best_splits(values: np.ndarray, least: int = LEAST_RUN) -> list[list[int]]:
    """Per row of ``values``, the positions of the first values after the cuts of the cheapest split.

    A cut costs 2 a ln(n), with ``a`` the mean distance of neighbouring values. Equal costs go to fewer
    cuts, then to earlier ones. Series of one length are searched together, as most are short.

    A run's median is one of the series' values, so a run costs the least, over these n levels, of its distances
    to one level. The search keeps the best split per level and takes n steps of n levels.
    """
    rows, n = values.shape
    if n < 2 * least:
        return [[] for _ in range(rows)]
    values = values - np.median(values, axis=1, keepdims=True)
    upto = np.zeros((n + 1, rows, n))  # distances of all values before a position to each level
    np.cumsum(np.abs(values.T[:, :, None] - values[None]), axis=0, out=upto[1:])
    price = 2 * np.abs(np.diff(values, axis=1)).mean(axis=1) * np.log(n)
    equal = 1e-9 * (upto[n].min(axis=1) + price)
    price = price + equal  # of equal costs, those with fewer cuts are the least
    rest = np.full((n + 1, rows), np.inf)  # cost of the best split from a position on, with the price of its cut
    rest[n] = 0
    level = upto[n].copy()
    for i in range(n - least, -1, -1):
        if i + least <= n - least:
            np.minimum(level, upto[i + least] + rest[i + least][:, None], out=level)
        rest[i] = (level - upto[i]).min(axis=1) + price
    found: list[list[int]] = [[] for _ in range(rows)]
    for row in np.flatnonzero(rest[0] - price < upto[n].min(axis=1) - equal / 2):
        at = 0
        while at < n:
            ends = np.arange(at + least, n + 1)
            total = (upto[ends, row] - upto[at, row]).min(axis=1) + rest[ends, row]
            at = int(ends[np.argmax(total <= total.min() + equal[row] / 2)])  # the first of the cheapest
            if at < n:
                found[row].append(at)
    return found


def best_cuts(values: np.ndarray, least: int = LEAST_RUN) -> list[int]:
    """:func:`best_splits` of one series."""
    return best_splits(values[None], least)[0]


def batch_cuts(series: list[np.ndarray], least: int = LEAST_RUN) -> list[list[int]]:
    """Cuts of each series. Those of one length go together, up to some megabytes of distances at a time."""
    lengths = np.array([len(values) for values in series])
    found: list[list[int]] = [[] for _ in series]
    for n in np.unique(lengths):
        same, size = np.flatnonzero(lengths == n), max(1, 500_000 // int(n) ** 2)
        for at in range(0, len(same), size):
            part = same[at:at + size]
            for row, cuts in zip(part, best_splits(np.stack([series[k] for k in part]), least)):
                found[row] = cuts
    return found


def level_shifts(rows: DataFrame, date: str = "Date", x: str = "Weekly_Sales", least: int = LEAST_RUN) -> DataFrame:
    """One row per cut of each pair's series: its date, and medians and lengths of the runs on both sides.

    ``rows`` has one row per pair and date; NULL values are skipped. Series under twice ``least`` values have no cuts.
    """
    series = rows.where(F.col(x).isNotNull()).groupBy(*PAIR_KEYS).agg(F.array_sort(F.collect_list(F.struct(
        F.col(date).alias("date"), F.col(x).alias("value")))).alias("weeks")).where(F.size("weeks") >= 2 * least)

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = {k: [] for k in ("row", "date", "before", "after", "n_before", "n_after")}
            arrays = batch["weeks"]
            ends, every = arrays.offsets.to_numpy(), arrays.values.field("value").to_numpy()
            series = [every[a:b] for a, b in zip(ends, ends[1:])]
            for row, cuts in enumerate(batch_cuts(series, least)):
                if not cuts:
                    continue
                dates, values = arrays[row].values.field("date"), series[row]
                edges = [0, *cuts, len(values)]
                for a, b, c in zip(edges, edges[1:], edges[2:]):
                    for key, value in zip(out, (row, dates[b], np.median(values[a:b]), np.median(values[b:c]), b - a, c - b)):
                        out[key].append(value)
            keys = batch.select(PAIR_KEYS).take(pa.array(out["row"], pa.int64()))
            yield pa.record_batch([*keys.columns, pa.array([d.as_py() for d in out["date"]], pa.date32()), pa.array(out["before"], pa.float64()),
                                   pa.array(out["after"], pa.float64()), pa.array(out["n_before"], pa.int64()), pa.array(out["n_after"], pa.int64())],
                                  names=[*PAIR_KEYS, "shift_date", "level_before", "level_after", "weeks_before", "weeks_after"])

    return series.mapInArrow(search, "Store long, Dept int, shift_date date, level_before double, level_after double, weeks_before long, weeks_after long")
